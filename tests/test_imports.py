"""Test the column statistics report for imported data. All values are synthetic."""

from shelfrank.jobs.imports import import_shop
from shelfrank.operators.profiles import compute_column_stats
from shelfrank.sources.folder import Folder
from tests.comparison import make_df, collect_sorted

SCHEMA = "count bigint, text string, pos double"


def test_column_stats_handle_nulls_empty_strings_duplicates_and_extreme_values(spark):
    rows = [
        (7, "7", 0.5),
        (7, "7", 0.5),
        (-(2**63), "", None),
        (0, " é", 10.0),
        (None, None, None),
    ]
    assert collect_sorted(compute_column_stats(make_df(spark, rows, SCHEMA))) == [
        ("count", 5, 1, 3, 23),
        ("pos", 5, 2, 2, 10),
        ("text", 5, 2, 2, 5),
    ]


def test_column_stats_are_zero_for_empty_table(spark):
    actual = collect_sorted(compute_column_stats(make_df(spark, [], SCHEMA)))
    assert actual == [(name, 0, 0, 0, 0) for name in ("count", "pos", "text")]


def test_numeric_columns_are_not_cast_to_string_before_aggregation(spark, capsys):
    compute_column_stats(spark.range(10).selectExpr("id", "id % 2 AS parity")).explain()
    before_first_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "Range" in before_first_shuffle and "as string" not in before_first_shuffle


def test_no_schema_inference_job_runs_on_written_tables(
    spark, sample_shop, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    original_publish = Folder.publish

    def publish_and_set_job_group(folder, write):
        original_publish(folder, write)
        if folder.path.endswith("/tables"):
            sc.setLocalProperty("spark.jobGroup.id", "after the import")

    monkeypatch.setattr(Folder, "publish", publish_and_set_job_group)
    table_names = "visitor_events", "item_properties", "target_visitors", "served_lists"
    try:
        import_shop(
            spark,
            *(f"{sample_shop}/{name}.parquet" for name in table_names),
            str(tmp_path),
        )
        assert sc.getLocalProperty("spark.jobGroup.id") == "after the import"
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("after the import") == []
