"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.models.warp import WarpSettings
from shelfrank.operators.lines import HEADER
from shelfrank.plans import streams_sql
from shelfrank.sources.table import Table
from shelfrank.streaming import categories, events, refresh, reranking, traffic
from shelfrank.streaming.runner import Pace
from tests.comparison import assert_same_rows, collect_sorted, run_sql
from tests.shops import make_edge_case_tables, make_clustered_tables, write_table

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_input_file(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    write_table(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
    )


def fail_after_first_commit(batch_id: int, monkeypatch) -> None:
    """Inject a failure after the batch's first table commit, before Spark marks the batch complete."""
    original_commit = Table.commit

    def commit_and_fail(table, df, label):
        original_commit(table, df, label)
        if label == f"batch-{batch_id}":
            monkeypatch.setattr(Table, "commit", original_commit)
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Table, "commit", commit_and_fail)


STREAM_CASES = [
    (events.follow_deliveries, ["event_lines"], streams_sql.DELIVERED_EVENTS),
    (events.follow_daily_counts, ["visitor_events"], streams_sql.DAILY_COUNTS),
    (events.follow_feedback, ["visitor_events"], streams_sql.RUNNING_FEEDBACK),
    (events.follow_baskets, ["visitor_events"], streams_sql.PAIR_COUNTS),
    (categories.follow_categories, ["item_properties"], streams_sql.CURRENT_CATEGORIES),
    (
        categories.follow_categorised_events,
        ["visitor_events", "item_properties"],
        streams_sql.ENRICHED_EVENTS,
    ),
    (
        traffic.follow_lookups,
        ["lookup_requests", "served_lists"],
        streams_sql.HOURLY_TRAFFIC,
    ),
    (
        reranking.follow_lists,
        ["event_lines", "served_lists", "item_factors"],
        streams_sql.RERANKED_LISTS,
    ),
]


@pytest.mark.parametrize(
    ("job", "tables", "sql"), STREAM_CASES, ids=[s[0].__name__ for s in STREAM_CASES]
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, awkward_shop, tmp_path, monkeypatch, job, tables, sql
):
    stream_table, *static_tables = tables
    rows = make_edge_case_tables()[stream_table]
    input_dir = tmp_path / "inbox"
    random.Random(0).shuffle(rows)
    paths = [
        input_dir,
        *(f"{awkward_shop}/{name}.parquet" for name in static_tables),
        tmp_path / "out",
    ]

    write_input_file(input_dir, stream_table, rows[0::3])
    write_input_file(input_dir, stream_table, rows[1::3])
    fail_after_first_commit(1, monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, *map(str, paths), ONE_FILE_PER_BATCH)
    write_input_file(input_dir, stream_table, rows[2::3])
    assert_same_rows(
        job(spark, *map(str, paths), ONE_FILE_PER_BATCH), run_sql(awkward_shop, sql)
    )


def test_stream_ingests_raw_csv_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    deliveries = [
        ["1,2,view,3,", "noon,2,view,3,"],
        ['"1","2","view","3",""\r', "", "5,2,view,3,"],
    ]
    assert events.follow_deliveries(spark, f"{input_dir}/*.csv", output_dir).isEmpty()
    for delivery_id, lines in enumerate(deliveries):
        (input_dir / f"{delivery_id}.csv").write_text("\n".join([HEADER, *lines]))
        result_df = events.follow_deliveries(spark, f"{input_dir}/*.csv", output_dir)
    assert collect_sorted(result_df) == [(1, 2, "view", 3), (5, 2, "view", 3)]
    rejected_df = spark.read.parquet(f"{output_dir}/quarantine/*").select(
        "line_no", "reason"
    )
    assert collect_sorted(rejected_df) == [(3, "bad_timestamp")]


def test_rejects_output_dir_from_another_job_or_without_checkpoint(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    copy_dir = tmp_path / "copy"
    write_input_file(input_dir, "visitor_events", [(1, 2, "view", 3, None)])
    events.follow_daily_counts(spark, str(input_dir), str(output_dir))
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        events.follow_feedback(spark, str(input_dir), str(output_dir))
    shutil.copytree(output_dir, copy_dir, ignore=shutil.ignore_patterns("checkpoint"))
    with pytest.raises(FileExistsError, match="is gone"):
        events.follow_daily_counts(spark, str(input_dir), str(copy_dir))


def test_rejects_input_files_with_missing_columns(spark, tmp_path):
    write_input_file(tmp_path / "inbox", "target_visitors", [(1, "spring")])
    with pytest.raises(ValueError, match="lacks ts_ms"):
        events.follow_feedback(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))


def test_refreshes_lists_only_for_visitors_with_new_events(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    initial_events = make_clustered_tables()["visitor_events"]
    targets_path = write_table(
        tmp_path / "targets.parquet", "target_visitors", [(1, ""), (777, "")]
    )

    def run_stream():
        paths = str(input_dir), targets_path, str(tmp_path / "out")
        return collect_sorted(
            refresh.follow_model(
                spark, *paths, 20, WarpSettings(epochs=8), ONE_FILE_PER_BATCH
            )
        )

    write_input_file(input_dir, "visitor_events", initial_events)
    before = run_stream()
    new_visitor_events = [
        (2 * 10**9, 777, "view", item, None) for item in (2, 6, 10, 14)
    ]
    write_input_file(input_dir, "visitor_events", new_visitor_events)
    fail_after_first_commit(1, monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    after = run_stream()

    assert after[:20] == before
    assert [(row[0], row[-1]) for row in after] == [(1, "batch-0")] * 20 + [
        (777, "batch-1")
    ] * 20
    # Both visitors get items from their own cluster; for the new one, this relies on prior training.
    assert sum(row[2] % 4 == 1 for row in after[:20]) >= 15
    assert sum(row[2] % 4 == 2 for row in after[20:]) >= 15
