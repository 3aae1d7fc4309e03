"""Validation of raw lines from incoming CSV event files.

The files are too malformed for a permissive CSV reader, which would accept signs, padding and
full-width digits and could not report why a line fails. Parsing here is strict: fields are split
at every comma, one enclosing pair of quotes is removed, and nothing is trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, size, split, when

HEADER = "timestamp,visitorid,event,itemid,transactionid"

VALID_LINES_SCHEMA = (
    "file_name string, line_no bigint, "
    "ts_ms bigint, visitorid bigint, event string, itemid bigint, transactionid bigint"
)
REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line_text string, reason string"
)

# Validation regex for each field, in header order. Eighteen digits always fit in 64 bits.
_FIELD_PATTERNS = {
    "timestamp": r"\A[0-9]{1,18}\z",
    "visitorid": r"\A[0-9]{1,18}\z",
    "event": r"(?s).",
    "itemid": r"\A[0-9]{1,18}\z",
    "transactionid": r"\A[0-9]{0,18}\z",
}


def _strip_quotes(field: str) -> Column:
    return expr(
        f"""IF({field} LIKE '"%"', substr({field}, 2, length({field}) - 2), {field})"""
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the five fields as strings, and an ``outcome``: 'valid' or the first failed check."""
    fields = {
        name: _strip_quotes(f"get(parts, {index})")
        for index, name in enumerate(_FIELD_PATTERNS)
    }
    outcome = (
        when(col("text") == "", "blank")
        .when(col("text") == HEADER, "header")
        .when(size("parts") != len(fields), "field_count")
    )
    for name, pattern in _FIELD_PATTERNS.items():
        outcome = outcome.when(~col(name).rlike(pattern), f"bad_{name}")
    strip_cr_expr = (
        "left(line_text, length(line_text) - int(endswith(line_text, chr(13))))"
    )
    return (
        lines_df.withColumn("text", expr(strip_cr_expr))
        # The single-row explode keeps downstream filters from re-splitting the line for every field.
        .withColumn("parts", explode(array(split("text", ",", len(fields) + 1))))
        .withColumns(fields)
        .withColumn("outcome", outcome.otherwise("valid"))
        .drop("text", "parts")
    )


def parse_valid_events(classified_df: DataFrame) -> DataFrame:
    """Parse the valid lines into typed events matching ``VALID_LINES_SCHEMA``."""
    return classified_df.filter("outcome = 'valid'").selectExpr(
        "file_name",
        "line_no",
        "try_cast(`timestamp` AS bigint) AS ts_ms",
        "try_cast(visitorid AS bigint) AS visitorid",
        "event",
        "try_cast(itemid AS bigint) AS itemid",
        "try_cast(nullif(transactionid, '') AS bigint) AS transactionid",
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return malformed lines with their rejection ``reason``, ignoring blank lines and headers."""
    rejected_df = classified_df.filter("outcome NOT IN ('valid', 'blank', 'header')")
    return rejected_df.selectExpr(
        "file_name", "line_no", "line_text", "outcome AS reason"
    )


def count_outcomes_by_file(classified_df: DataFrame) -> DataFrame:
    """Return the line count, first line number and share of the file, per file and outcome."""
    counts_df = classified_df.groupBy("file_name", "outcome").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )
    # Each window partition has one row per outcome, so at most nine.
    return counts_df.selectExpr(
        "*", "lines / sum(lines) OVER (PARTITION BY file_name) AS share"
    )
