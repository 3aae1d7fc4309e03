"""Expressions over columns of type ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str) -> Column:
    """Return the dot product, accumulated in index order."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )


def add(left: str, right: str) -> Column:
    """Add two vectors element-wise, treating a null vector as zeros."""
    return expr(
        f"coalesce(zip_with({left}, {right}, (a, b) -> a + b), {left}, {right})"
    )


def vector_sum(vector: str, dim: int, weight: str = "1") -> Column:
    """Aggregate vectors into their weighted sum, using one partial aggregate per element."""
    sum_exprs = ", ".join(f"sum(({weight}) * {vector}[{i}])" for i in range(dim))
    return expr(f"array({sum_exprs})")


def outer_product_sum(vector: str, dim: int, weight: str = "1") -> Column:
    """Sum ``weight * v * transpose(v)`` and return the upper triangle in row-major order."""
    sum_exprs = ", ".join(
        f"sum(({weight}) * {vector}[{i}] * {vector}[{j}])"
        for i in range(dim)
        for j in range(i, dim)
    )
    return expr(f"array({sum_exprs})")
