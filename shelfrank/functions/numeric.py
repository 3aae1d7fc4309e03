"""Deterministic arithmetic that does not depend on session config or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def floor_to(column: str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, e.g. a timestamp to its UTC day."""
    return F.expr(f"{column} - pmod({column}, {step}L)")


def _round_to_bits_sql(expr: str, bits: int) -> str:
    """Return SQL that rounds a double to ``bits`` significant bits (Veltkamp splitting)."""
    scaled = f"(({expr}) * {2 ** (53 - bits) + 1}D)"
    return f"({scaled} - ({scaled} - ({expr})))"


def stable_sum(expr: str) -> Column:
    """Sum a double-typed SQL expression so that the result does not depend on row order.

    A plain floating-point sum rounds after every row, so its last digits depend on row order and
    scores that should tie are ranked nondeterministically. Each term is instead split into three
    low-precision parts that sum exactly while the total is within about 10^10 times the smallest
    term. Beyond that, accuracy matches a plain sum. Partial aggregation still applies.
    """
    coarse = _round_to_bits_sql(expr, 18)
    fine = _round_to_bits_sql(expr, 36)
    return F.expr(f"sum({coarse}) + (sum({fine} - {coarse}) + sum(({expr}) - {fine}))")
