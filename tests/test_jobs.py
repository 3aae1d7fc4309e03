"""End-to-end tests for batch jobs, including their behaviour on reruns."""

import csv
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank import cli
from shelfrank.jobs import feedback, ingestion, serving
from shelfrank.models.warp import WarpSettings
from shelfrank.plans import deliveries_sql, serving_sql
from shelfrank.plans.shop import ShopTables
from shelfrank.plans.shop_sql import CLEAN_CTE, CATEGORY_RECORDS_CTE, split_cte
from tests.comparison import assert_same_rows, collect_sorted, run_sql
from tests.shops import make_edge_case_tables, make_clustered_tables, write_table

CSV_HEADERS = {
    "visitor_events": ["timestamp", "visitorid", "event", "itemid", "transactionid"],
    "item_properties": ["timestamp", "itemid", "property", "value"],
    "target_visitors": ["visitorid", "campaign"],
}

PAIRS_PER_VECTOR_SQL = f"""WITH {CLEAN_CTE}, {split_cte(95)}
SELECT 'visitor' AS kind, visitorid AS id, count(DISTINCT itemid) AS pairs FROM train GROUP BY ALL
UNION ALL SELECT 'item', itemid, count(DISTINCT visitorid) FROM train GROUP BY ALL"""


@pytest.fixture(scope="module")
def csv_files(tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("files")
    for name, rows in make_clustered_tables().items():
        with open(folder / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([CSV_HEADERS[name], *rows])
    return {name: str(folder / f"{name}.csv") for name in CSV_HEADERS}


def load_saved_vectors(model_dir: Path, entity_type: str) -> dict:
    table = pq.read_table(model_dir / f"{entity_type}_factors.parquet").to_pydict()
    return {
        key: np.array([*factors, bias]) for key, factors, bias in zip(*table.values())
    }


def rank_items(
    visitor_vector: np.ndarray, item_vectors: dict
) -> list[tuple[int, float]]:
    scores = {
        item: visitor_vector[:-1] @ v[:-1] + visitor_vector[-1] + v[-1]
        for item, v in item_vectors.items()
    }
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))


def rank_item_ids(visitor_vector: np.ndarray, item_vectors: dict) -> list[int]:
    return [item for item, _ in rank_items(visitor_vector, item_vectors)]


def brute_force_mean_metrics(
    model_dir: Path, shop_dir: str, split_sql: str, num_unscored: int = 0
) -> tuple:
    """Recompute mean AUC and precision@100 from saved factors by brute force."""
    visitor_vectors = load_saved_vectors(model_dir, "visitor")
    item_vectors = load_saved_vectors(model_dir, "item")
    if (model_dir / "category_factors.parquet").exists():
        item_categories_sql = f"""WITH {CLEAN_CTE}, {CATEGORY_RECORDS_CTE}, {split_sql}
            SELECT itemid, arg_max(category, category_ms) FROM records
            SEMI JOIN train USING (itemid)
            WHERE category_ms <= (SELECT max(ts_ms) FROM train) GROUP BY itemid"""
        category_vectors = load_saved_vectors(model_dir, "category")
        for item, category in zip(
            *run_sql(shop_dir, item_categories_sql).to_pydict().values()
        ):
            item_vectors[item] += category_vectors[category]
    holdout_sql = f"WITH {CLEAN_CTE}, {split_sql} SELECT visitorid, list(itemid) FROM test GROUP BY visitorid"
    metrics = []
    for visitor, positives in zip(*run_sql(shop_dir, holdout_sql).to_pydict().values()):
        ids, scores = map(
            np.array, zip(*rank_items(visitor_vectors[visitor], item_vectors))
        )
        is_positive = np.isin(ids, positives)
        negative_scores = np.append(scores[~is_positive], [-np.inf] * num_unscored)
        auc = (np.sign(scores[is_positive, None] - negative_scores).mean() + 1) / 2
        metrics.append((auc, is_positive[:100].sum() / 100))
    return len(metrics), *map(pytest.approx, np.mean(metrics, axis=0))


def test_cli_writes_collaborative_recommendations(
    spark, csv_files, clustered_shop, tmp_path
):
    cli.main(
        [
            "recommend-collaborative",
            "--events",
            csv_files["visitor_events"],
            "--length",
            "115",
        ]
        + [
            "--targets",
            csv_files["target_visitors"],
            "--output",
            str(tmp_path),
            "--seed",
            "7",
        ]
    )
    rows = []
    for part_file in (tmp_path / "recommendations.csv").glob("*.csv"):
        header, *body = csv.reader(part_file.read_text().splitlines())
        assert header == ["visitorid", *(f"item_{rank}" for rank in range(115))]
        rows += [list(map(int, row)) for row in body]
    assert sorted(row[0] for row in rows) == sorted([*range(20), 3, 500, 999])

    visitor_vectors, item_vectors = (
        load_saved_vectors(tmp_path / "model", entity_type)
        for entity_type in ("visitor", "item")
    )
    popularity_sql = f"""WITH {CLEAN_CTE}, {split_cte(95)}
        SELECT itemid FROM train GROUP BY itemid ORDER BY count(DISTINCT visitorid) DESC, itemid"""
    popular_items = run_sql(clustered_shop, popularity_sql)["itemid"].to_pylist()
    for visitor, *recommended_items in rows:
        ranked_items = (
            rank_item_ids(visitor_vectors[visitor], item_vectors)
            if visitor < 20
            else popular_items
        )
        assert recommended_items == [*ranked_items, 112, 113, 114]
    in_same_cluster = [
        item % 4 == row[0] % 4 for row in rows if row[0] < 20 for item in row[1:21]
    ]
    assert np.mean(in_same_cluster) > 0.8


def lift_over_popularity(
    recommendations: list[tuple], shop_dir: str, split_name: str, train_pct: int
) -> float:
    """Return the ratio of recommendation hits to popularity baseline hits on the given split."""

    def fetch_rows(statement: str) -> list[tuple]:
        table = run_sql(
            shop_dir, f"WITH {CLEAN_CTE}, {split_cte(train_pct)} {statement}"
        )
        return list(zip(*table.to_pydict().values()))

    observed_pairs = set(fetch_rows(f"SELECT visitorid, itemid FROM {split_name}"))
    popularity_sql = (
        "SELECT itemid FROM train GROUP BY 1 ORDER BY count(DISTINCT visitorid) DESC, 1"
    )
    baseline_pairs = {
        (visitor, *item)
        for item in fetch_rows(popularity_sql)[:100]
        for visitor in dict(recommendations)
    }
    return len(observed_pairs & set(recommendations)) / len(
        observed_pairs & baseline_pairs
    )


def test_rejects_reusing_output_folder_with_different_settings(
    spark, csv_files, tmp_path
):
    feedback.build_feedback_matrix(spark, csv_files["visitor_events"], str(tmp_path))
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        feedback.build_feedback_matrix(
            spark, csv_files["visitor_events"], str(tmp_path), None
        )


def test_overlapping_deliveries_ingest_each_line_exactly_once(
    spark, awkward_shop, tmp_path
):
    partial_rows = make_edge_case_tables()["event_lines"][::2]
    partial_path = write_table(tmp_path / "part.parquet", "event_lines", partial_rows)
    for input_path in (
        partial_path,
        f"{awkward_shop}/event_lines.parquet",
        partial_path,
    ):
        events_df = ingestion.ingest_deliveries(
            spark, input_path, str(tmp_path / "out")
        )
    assert_same_rows(events_df, run_sql(awkward_shop, deliveries_sql.INGESTED_EVENTS))
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/*")
    malformed_counts_sql = f"""SELECT file_name, outcome AS reason, lines AS count
        FROM ({deliveries_sql.LINE_OUTCOMES}) WHERE outcome NOT IN ('valid', 'blank', 'header')"""
    reason_counts_df = quarantine_df.groupBy("file_name", "reason").count()
    assert_same_rows(reason_counts_df, run_sql(awkward_shop, malformed_counts_sql))


def test_merge_deliveries_is_idempotent(spark, awkward_shop):
    args = ShopTables(spark, awkward_shop).job_arguments(
        "visitor_events", "event_lines"
    )
    ingestion.merge_deliveries(*args)
    expected = run_sql(awkward_shop, deliveries_sql.MERGED_LOG)
    assert_same_rows(ingestion.merge_deliveries(*args), expected)


def test_add_interactions_is_idempotent(spark, tmp_path):
    old_path = write_table(
        tmp_path / "old.parquet", "visitor_events", [(1, 1, "view", 5, None)] * 2
    )
    new_path = write_table(
        tmp_path / "new.parquet", "visitor_events", [(2, 1, "addtocart", 6, None)]
    )
    for events_path, batch_name in (
        (old_path, "july"),
        (new_path, "august"),
        (new_path, "august"),
    ):
        ingestion.add_interactions(
            spark, events_path, str(tmp_path / "out"), batch_name
        )
    interactions_df = ingestion.read_interactions(
        spark, str(tmp_path / "out"), "august"
    )
    assert collect_sorted(interactions_df) == [
        (1, 5, 2, 1, 3.0, "kept"),
        (1, 6, 1, 2, 3.0, "inserted"),
    ]


def test_property_snapshot_handles_overlapping_out_of_order_batches(
    spark, awkward_shop, tmp_path
):
    rows = sorted(
        make_edge_case_tables()["item_properties"], key=lambda row: -(row[0] or 0)
    )
    for batch_id, batch in enumerate([rows[:300], rows[200:]]):
        path = write_table(tmp_path / f"{batch_id}.parquet", "item_properties", batch)
        snapshot_df = ingestion.update_property_snapshot(
            spark, path, str(tmp_path / "out")
        )
    assert_same_rows(
        snapshot_df, run_sql(awkward_shop, deliveries_sql.PROPERTY_SNAPSHOT)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/*").drop("commit_no")
    assert set(collect_sorted(quarantine_df)) == {row for row in rows if None in row}


def test_release_rollout_is_idempotent(spark, awkward_shop, tmp_path):
    shop = ShopTables(spark, awkward_shop)
    inputs = shop.path("served_lists"), shop.path("target_visitors"), awkward_shop
    expected = run_sql(awkward_shop, serving_sql.ROLLED_OUT_LISTS)
    for _ in range(2):
        assert_same_rows(
            serving.roll_out_lists(spark, *inputs, str(tmp_path), "may"), expected
        )
    lookup_df = serving.open_lookup_table(spark, str(tmp_path)).read()
    assert_same_rows(lookup_df, expected.select(["visitorid", "itemids"]))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
