"""Tests for file readers and atomic table writes."""

import csv
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from shelfrank.operators.lists import build_served_lists
from shelfrank.sources import readers
from shelfrank.sources.folder import Folder
from shelfrank.sources.scratch import get_checkpoint_root, materialize, scratch_scope
from shelfrank.sources.table import Table, merge_latest, merge_sum
from tests.comparison import make_df, collect_sorted


def write(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = "itemid,note,event,transactionid,visitorid,timestamp\n7,x,view,,5000000000,1000\n"
    path = write(tmp_path / "events.csv", text)
    assert collect_sorted(readers.read_events(spark, path)) == [
        (1000, 5000000000, "view", 7, None)
    ]
    assert collect_sorted(readers.read_target_visitors(spark, path)) == [(5000000000,)]


def test_missing_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="visitorid"):
        readers.read_target_visitors(
            spark, write(tmp_path / "targets.csv", "visitor\n1\n")
        )


def test_malformed_number_in_event_log_raises(spark, tmp_path):
    # The malformed line is synthetic test data.
    text = "timestamp,visitorid,event,itemid,transactionid\nnoon,1,view,2,\n"
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        readers.read_events(spark, write(tmp_path / "events.csv", text)).collect()


def test_parses_quoted_and_empty_numeric_fields(spark, tmp_path):
    text = '"timestamp","visitorid","event","itemid","transactionid"\n"1","2","view","3",""\n'
    events_df = readers.read_events(spark, write(tmp_path / "events.csv", text))
    targets_path = write(tmp_path / "targets.csv", 'visitorid\n7\n""\n')
    assert collect_sorted(events_df) == [(1, 2, "view", 3, None)]
    assert collect_sorted(readers.read_target_visitors(spark, targets_path)) == [
        (None,),
        (7,),
    ]


def test_wide_list_rows_can_omit_trailing_fields(spark, tmp_path):
    path = write(
        tmp_path / "lists.csv", "visitorid,item_0,item_1,item_2\n1,7,8,9\n2,9\n3\n"
    )
    expected = [(1, [7, 8, 9]), (2, [9]), (3, [])]
    assert (
        collect_sorted(build_served_lists(readers.read_wide_lists(spark, path)))
        == expected
    )


@pytest.mark.parametrize("line", ["1,x", "x", "1,2.5,3", "1,2,3,4", f"1,{2**63}"])
def test_malformed_wide_list_row_raises(spark, tmp_path, line):
    # The malformed lines are synthetic test data.
    path = write(tmp_path / "lists.csv", f"visitorid,item_0,item_1\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        build_served_lists(readers.read_wide_lists(spark, path)).collect()


def test_parquet_reader_validates_columns_and_accepts_source_names(spark, tmp_path):
    events_df = make_df(
        spark,
        [(1, 2, "view", 3, None)],
        readers.EVENTS_SCHEMA.replace("ts_ms", "timestamp"),
    )
    events_df.write.parquet(valid_path := str(tmp_path / "whole"))
    events_df.drop("itemid").write.parquet(
        missing_column_path := str(tmp_path / "lacking")
    )
    assert readers.read_events(spark, valid_path).first().ts_ms == 1
    with pytest.raises(ValueError, match="lacks itemid"):
        readers.read_events(spark, missing_column_path)


def test_properties_csv_is_splittable_when_multiline_is_disabled(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = "".join(f'1,{item},title,"a, b"\n' for item in range(200))
    path = write(
        tmp_path / "properties.csv", f"timestamp,itemid,property,value\n{lines}"
    )
    multiline_df = readers.read_item_properties(spark, path)
    configure({readers.MULTILINE_SETTING: "false"})
    split_df = readers.read_item_properties(spark, path)
    assert collect_sorted(split_df) == collect_sorted(multiline_df)
    assert split_df.rdd.getNumPartitions() > multiline_df.rdd.getNumPartitions()


def test_property_values_are_read_unchanged(spark, tmp_path):
    values = [
        "",
        None,
        " 7 ",
        "007",
        'say "hi", \\',
        "two\nlines",
        "two\r\nlines",
        "é" * 40_000,
    ]
    rows = [(1, item, "title", value) for item, value in enumerate(values)]
    with open(tmp_path / "properties.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
        writer.writerows([("timestamp", "itemid", "property", "value"), *rows])
    assert collect_sorted(readers.read_item_properties(spark, file.name)) == rows


def test_wide_lists_keep_last_row_per_visitor_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = "".join(f"{n % 2},{n},,{n + 1000}\n" for n in range(300))
    path = write(
        tmp_path / "lists.csv",
        f"visitorid,item_10,item_1,item_2\n{lines},1,2,3\n5,,,\n",
    )
    expected = [(0, [1298, 298]), (1, [1299, 299]), (5, [])]
    assert (
        collect_sorted(build_served_lists(readers.read_wide_lists(spark, path)))
        == expected
    )


def test_raw_lines_are_numbered_per_file_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in "ab":
        write(
            tmp_path / f"{name}.csv", "".join(f"{name} {n}\r\n" for n in range(1, 201))
        )
    lines = collect_sorted(readers.read_event_lines(spark, f"{tmp_path}/*.csv"))
    expected = [
        (f"{name}.csv", n, f"{name} {n}\r") for name in "ab" for n in range(1, 201)
    ]
    assert [
        (Path(file).name, line_no, text) for file, line_no, text in lines
    ] == expected


def test_publish_cleans_up_on_failure_and_does_not_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "table"))

    def write_and_fail(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise OSError("stopped by the test")

    with pytest.raises(OSError, match="stopped by the test"):
        folder.publish(write_and_fail)
    assert not list(tmp_path.iterdir())
    published_df = folder.publish_table(spark.range(2))
    with pytest.raises(FileExistsError):
        folder.publish_table(spark.range(5))
    assert collect_sorted(published_df) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(merge_latest("key"), [(0, 4), (1, 5)]), (merge_sum("key"), [(0, 6), (1, 9)])],
)
def test_compaction_preserves_rows_and_commit_history(spark, tmp_path, merge, expected):
    table = Table(
        Folder(spark, str(tmp_path)), "key int, amount bigint", merge, compact_after=2
    )
    for delivery_id in [1, 2, 3, 1, 4, 5, 3]:
        df = make_df(spark, [(delivery_id % 2, delivery_id)], table.schema)
        table.commit_once(f"delivery-{delivery_id}", df.distinct)
    assert collect_sorted(table.read()) == expected
    assert all("compacted" in file for file in table.read().inputFiles())
    assert collect_sorted(table.read(before="delivery-3")) == [(0, 2), (1, 1)]


def test_append_only_commits_are_compacted(spark, tmp_path):
    table = Table(Folder(spark, str(tmp_path)), "id bigint", compact_after=2)
    for delivery_id in [*range(7), 0]:
        table.commit_once(
            f"delivery-{delivery_id}",
            spark.range(delivery_id, delivery_id + 1).distinct,
        )
    assert collect_sorted(table.read()) == [(delivery_id,) for delivery_id in range(7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_read_merges_only_requested_keys(spark, tmp_path):
    merge_input_counts = []

    def merge(df):
        merge_input_counts.append(df.count())
        return merge_sum("id")(df)

    table = Table(Folder(spark, str(tmp_path)), "id bigint, amount bigint", merge)
    for _ in range(2):
        table.commit(spark.range(1000).selectExpr("id", "id AS amount"))
    assert collect_sorted(table.read(keys=spark.range(3, 5))) == [(3, 6), (4, 8)]
    assert merge_input_counts == [4]


def test_scratch_tables_are_stored_in_checkpoint_dir_until_scope_exits(spark):
    outer_scope_df = materialize(spark.range(2))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        root = urlparse(get_checkpoint_root(spark)).path
        assert files and all(
            file.is_relative_to(root) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)
    assert collect_sorted(outer_scope_df) == [(0,), (1,)]


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)
