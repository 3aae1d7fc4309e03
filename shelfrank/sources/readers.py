"""Typed readers for the shop's inputs.

A path whose last component has the extension ``.csv`` (including ``.csv.gz`` and similar) is read
as CSV with a header, and any other path as Parquet. Either may be a file, a folder or a glob.
Columns are selected by name, and a missing column raises an error.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfrank.sources.scratch import materialize

EVENTS_SCHEMA = (
    "ts_ms bigint, visitorid bigint, event string, itemid bigint, transactionid bigint"
)
EVENT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
ITEM_PROPERTIES_SCHEMA = (
    "ts_ms bigint, itemid bigint, property string, prop_value string"
)
TARGET_VISITORS_SCHEMA = "visitorid bigint"
LOOKUP_REQUESTS_SCHEMA = "request_id bigint, ts_ms bigint, visitor_text string"

# Maps column names in the shop's source files to their canonical names.
CSV_ALIASES = {"timestamp": "ts_ms", "value": "prop_value"}

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Use a sentinel absent from the data, so an unquoted empty field is null and "" stays empty.
    "nullValue": "\uffff",
    # Validate every file's header, so that mismatched columns raise an error.
    "enforceSchema": False,
}

# A free-text CSV file is read by a single task because its values may span lines. If there are no
# multiline values, set this to false to read such files in parallel.
MULTILINE_SETTING = "spark.shelfrank.csv.multiLine"

# A line's position in its file. One task reads each block sequentially, so IDs follow line order.
_LINE_POSITION_EXPRS = [
    "input_file_name() AS file_name",
    "input_file_block_start() AS block",
    "monotonically_increasing_id() AS serial",
]

_ITEM_COLUMN_PATTERN = re.compile(r"item_([0-9]+)")


def is_csv(path: str) -> bool:
    """Return whether the path has a CSV extension."""
    return "csv" in path.rstrip("/").rsplit("/", 1)[-1].lower().split(".")[1:]


def get_item_columns(columns: list[str]) -> list[str]:
    """Return the ``item_<n>`` columns of a wide list file, in numeric order."""
    positions = {
        name: int(match[1])
        for name in columns
        if (match := _ITEM_COLUMN_PATTERN.fullmatch(name))
    }
    return sorted(positions, key=positions.get)


def resolve_schema(path: str, source_columns: Sequence[str], schema: str) -> StructType:
    """Return the declared schema with its fields named as they appear in ``source_columns``."""
    source_names = {CSV_ALIASES.get(name, name): name for name in source_columns} | {
        name: name for name in source_columns
    }
    declared_schema = StructType.fromDDL(schema)
    if missing := [name for name in declared_schema.names if name not in source_names]:
        display_names = {
            name: f"{name} (or {alias})" for alias, name in CSV_ALIASES.items()
        }
        missing_text = ", ".join(display_names.get(name, name) for name in missing)
        raise ValueError(
            f"{path} lacks {missing_text}; its columns are {list(source_columns)}"
        )
    return StructType(
        [
            StructField(source_names[field.name], field.dataType)
            for field in declared_schema
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared Parquet columns. Fail on missing ones, which Spark would read as null."""
    read_schema = resolve_schema(path, spark.read.parquet(path).columns, schema)
    return spark.read.schema(read_schema).parquet(path).withColumnsRenamed(CSV_ALIASES)


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    if is_csv(path):
        return spark.read.options(**CSV_OPTIONS).csv(path).columns
    return spark.read.parquet(path).columns


def _raise_malformed_record(path: str, reason: str, value_column: str) -> Column:
    return raise_error(
        concat(lit(f"MALFORMED_RECORD in {path}, {reason}: "), value_column)
    )


def _parse_number(path: str, column: str, strict: bool) -> Column:
    """Parse a CSV column as bigint. Empty fields become null, whether quoted or not."""
    parsed = col(column).try_cast("bigint")
    parse_error = when(
        col(column) != "",
        _raise_malformed_record(path, f"{column} is no number", column),
    )
    return coalesce(parsed, parse_error) if strict else parsed


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    free_text: bool,
    strict: bool,
    ragged: bool,
) -> DataFrame:
    header = _read_column_names(spark, path)
    read_schema = resolve_schema(path, header, schema)
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path,
        StructType(
            [StructField(name, StringType()) for name in header + ["_uneven"] * ragged]
        ),
        mode="FAILFAST" if strict and not ragged else "PERMISSIVE",
        multiLine=free_text and spark.conf.get(MULTILINE_SETTING, "true"),
        columnNameOfCorruptRecord="_uneven",
    )
    parsed_columns = {
        field.name: _parse_number(path, field.name, strict)
        for field in read_schema
        if field.dataType == LongType()
    }
    if ragged:
        has_extra_fields = regexp_count("_uneven", lit(",")) >= len(header)
        field_count_check = when(
            has_extra_fields,
            _raise_malformed_record(path, "too many fields", "_uneven"),
        )
        parsed_columns[read_schema.names[0]] = field_count_check.otherwise(
            parsed_columns[read_schema.names[0]]
        )
    return (
        raw_df.withColumns(parsed_columns)
        .select(read_schema.names)
        .withColumnsRenamed(CSV_ALIASES)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    free_text: bool = False,
    strict: bool = True,
    ragged: bool = False,
) -> DataFrame:
    """Read the declared columns by name, regardless of their order in the file.

    The options apply to CSV only. ``free_text`` allows multiline values. Malformed numbers raise
    an error if ``strict`` is set and become null otherwise. ``ragged`` allows lines to omit
    trailing fields.
    """
    if is_csv(path):
        return _read_csv(spark, path, schema, free_text, strict, ragged)
    return read_parquet(spark, path, schema)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log, failing on malformed CSV lines. Use ingestion for raw deliveries."""
    return read_table(spark, path, EVENTS_SCHEMA)


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the file name and block offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(*_LINE_POSITION_EXPRS[:2], "value AS line_text")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to ``with_file_position`` output, unless present."""
    if "line_no" in lines_df.columns:
        return lines_df
    lines_df = materialize(lines_df.selectExpr("*", _LINE_POSITION_EXPRS[2]))
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        expr(
            "sum(count(*)) OVER (PARTITION BY file_name ORDER BY block) - max(serial) AS shift"
        )
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw event lines from a Parquet table, or from CSV files with 1-based line numbers."""
    if is_csv(path):
        return with_line_numbers(
            with_file_position(spark.read.text(path, lineSep="\n"))
        )
    return read_parquet(spark, path, EVENT_LINES_SCHEMA)


def read_item_properties(spark: SparkSession, path: str) -> DataFrame:
    """Read the property change log. Values stay text and may span lines; bad numbers are null."""
    return read_table(spark, path, ITEM_PROPERTIES_SCHEMA, free_text=True, strict=False)


def read_target_visitors(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``visitorid`` column of a target list, keeping duplicates."""
    return read_table(spark, path, TARGET_VISITORS_SCHEMA)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup service's request log."""
    return read_table(spark, path, LOOKUP_REQUESTS_SCHEMA, free_text=True)


def read_list_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read ``visitorid``, all item columns and, if present, ``line_no`` from a list file.

    Trailing items missing from a CSV line are null.
    """
    source_columns = _read_column_names(spark, path)
    columns = [
        "visitorid",
        *get_item_columns(source_columns),
        *({"line_no"} & set(source_columns)),
    ]
    return read_table(
        spark, path, ", ".join(f"{name} bigint" for name in columns), ragged=True
    )


def read_wide_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read a list file of any width as ``line_no``, ``visitorid`` and the array ``slots``.

    ``slots`` holds the item columns in numeric order, nulls included. ``line_no`` is only a sort
    key. If the file has no such column, it is derived from the file name and line position.
    """
    wide_df = read_list_columns(spark, path)
    position_expr = f"struct({', '.join(_LINE_POSITION_EXPRS)})"
    return wide_df.selectExpr(
        f"{'line_no' if 'line_no' in wide_df.columns else position_expr} AS line_no",
        "visitorid",
        f"CAST(array({', '.join(get_item_columns(wide_df.columns))}) AS array<bigint>) AS slots",
    )
