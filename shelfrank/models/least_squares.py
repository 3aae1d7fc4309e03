"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008).

Every visitor-item combination has a preference: 1 for an observed pair, otherwise 0. It is weighted
by ``1 + confidence * score``, so that rarer actions count as stronger evidence.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size

from shelfrank.functions.arrays import from_matrix, to_matrix
from shelfrank.functions.parcels import PACKED_RECORDS_SCHEMA
from shelfrank.functions.vectors import outer_product_sum, vector_sum
from shelfrank.models import least_squares_stages as stages
from shelfrank.models.factors import FactorModel
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ordering import add_row_index
from shelfrank.sources.scratch import get_checkpoint_root, materialize, shuffle_cleanup

BLOCK_PAIRS = 2_000_000
# Hot keys (ids with more pairs than this) get no block; their equations are summed cluster-wide.
BUSY_PAIRS = 200_000
MLLIB_BLOCK_PAIRS = 5_000_000
_MIN_BLOCKS = 4


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters; each vector's regularisation is scaled by its number of pairs."""

    factors: int = 10
    iterations: int = 10
    seed: int = 0
    confidence: float = 10.0
    regularisation: float = 0.01
    # The join solver handles any input. MLlib is faster, but initialises factors differently, uses
    # 32-bit ids and holds all pairs of an id in a single task's memory.
    solver: Literal["joins", "mllib"] = "joins"


def _compute_gram_matrix(fixed: DataFrame, length: int) -> np.ndarray:
    """Return the upper triangle of the fixed side's Gram matrix, shared by all equations."""
    return np.array(fixed.agg(outer_product_sum("factors", length)).first()[0], float)


def _solve(
    pairs: DataFrame,
    key: str,
    fixed: DataFrame,
    shared: np.ndarray,
    confidence: float,
    ridge: str,
) -> DataFrame:
    """Solve for the ``factors`` of each ``key``, given the other side's ``fixed`` ids and factors.

    ``ridge`` is an aggregate SQL expression. The normal equations are sums over pairs, so they are
    aggregated before the shuffle. The ``shared`` Gram matrix accounts for all unobserved pairs.
    """
    length = math.isqrt(2 * len(shared))
    equations = (
        join_dimension(pairs, fixed, fixed.columns[0])
        .groupBy(key)
        .agg(
            outer_product_sum("factors", length, f"{confidence}D * score").alias(
                "upper"
            ),
            vector_sum("factors", length, f"1 + {confidence}D * score").alias("target"),
            expr(f"double({ridge}) AS ridge"),
        )
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.triu_indices(length)
        for batch in batches:
            matrices = batch["ridge"].to_numpy()[:, None, None] * np.eye(length)
            matrices[:, rows, columns] += shared + to_matrix(batch["upper"])
            matrices[:, columns, rows] = matrices[:, rows, columns]
            solutions = np.linalg.solve(
                matrices, to_matrix(batch["target"])[:, :, None]
            )
            yield pa.record_batch(
                {key: batch[key], "factors": from_matrix(solutions[:, :, 0])}
            )

    return equations.mapInArrow(solve_batches, f"{key} bigint, factors array<double>")


def fold_in(
    pairs: DataFrame, model: FactorModel, regularisation: float = 0.1
) -> DataFrame:
    """Compute ``factors`` for new visitors from their scored pairs, holding item factors fixed."""
    new_visitor_pairs = join_dimension(pairs, model.visitors, "visitorid", "left_anti")
    items = model.items.select("itemid", "factors")
    length = (items.select(size("factors")).first() or [1])[0]
    return _solve(
        new_visitor_pairs,
        "visitorid",
        items,
        _compute_gram_matrix(items, length),
        1,
        str(regularisation),
    )


def _with_blocks(pairs: DataFrame, blocks: int) -> DataFrame:
    """Add hash-based visitor and item block ids to each pair, using -1 for hot keys."""
    blocked_pairs = pairs.selectExpr("visitorid", "itemid", "double(score) AS score")
    for key in ("visitorid", "itemid"):
        hot_keys = materialize(
            pairs.groupBy(key).count().filter(f"count > {BUSY_PAIRS}")
        )
        block_id = expr(f"IF(count IS NULL, int(pmod(xxhash64({key}), {blocks})), -1)")
        blocked_pairs = (
            join_dimension(blocked_pairs, hot_keys, key, "left")
            .withColumn(f"{key}_block", block_id)
            .drop("count")
        )
    return materialize(blocked_pairs)


def _make_half_step(
    blocked_pairs: DataFrame,
    key: str,
    other_key: str,
    blocks: int,
    settings: AlsSettings,
) -> Callable[[DataFrame], DataFrame]:
    """Pack the pairs by ``key`` once and return a function that solves this side from the other."""
    rows = blocked_pairs.filter(f"{key}_block >= 0").selectExpr(
        f"{key}_block AS block",
        f"{key} AS id",
        f"{other_key} other",
        "score",
        f"{other_key}_block onward",
    )
    sorted_pairs = rows.repartitionById(blocks, "block").sortWithinPartitions("other")
    packed_pairs = materialize(
        sorted_pairs.mapInArrow(stages.pack_pairs, PACKED_RECORDS_SCHEMA)
    )
    hot_pairs = materialize(
        blocked_pairs.filter(f"{key}_block < 0").select(key, other_key, "score")
    )
    has_hot_keys = not hot_pairs.isEmpty()
    confidence = settings.confidence
    ridge = settings.regularisation

    def run_half_step(fixed: DataFrame) -> DataFrame:
        gram_upper = _compute_gram_matrix(fixed, settings.factors)
        gram = np.eye(settings.factors)
        upper_indices = np.triu_indices(settings.factors)
        gram[upper_indices] = gram.T[upper_indices] = gram_upper
        solve = partial(
            stages.solve_block, shared=gram, confidence=confidence, ridge=ridge
        )
        records = packed_pairs.union(
            fixed.mapInArrow(stages.deal_copies, PACKED_RECORDS_SCHEMA)
        )
        solved = records.repartitionById(blocks, "destination").mapInArrow(
            solve, stages.VECTORS
        )
        if has_hot_keys:
            fixed_factors = fixed.selectExpr(f"id AS {other_key}", "factors")
            hot_factors = _solve(
                hot_pairs,
                key,
                fixed_factors,
                gram_upper,
                confidence,
                f"{ridge}D * count(*)",
            )
            solved = solved.union(
                hot_factors.selectExpr("*", f"sequence(0, {blocks - 1})")
            )
        return materialize(solved)

    return run_half_step


def _alternate_with_joins(pairs: DataFrame, settings: AlsSettings) -> list[DataFrame]:
    """Run ALS with block joins, sending each vector once to every block that needs it."""
    with shuffle_cleanup(pairs.sparkSession):
        blocks = max(_MIN_BLOCKS, math.ceil(pairs.count() / BLOCK_PAIRS))
        blocked_pairs = _with_blocks(pairs, blocks)
        solve_items = _make_half_step(
            blocked_pairs, "itemid", "visitorid", blocks, settings
        )
        solve_visitors = _make_half_step(
            blocked_pairs, "visitorid", "itemid", blocks, settings
        )
        uniform_expr = f"xxhash64(visitorid, i, {settings.seed}L) / pow(2, 64)"
        factors_expr = f"transform(sequence(1, {settings.factors}), i -> {uniform_expr}) AS factors"
        routes = blocked_pairs.groupBy("visitorid").agg(
            expr("collect_set(nullif(itemid_block, -1)) AS blocks")
        )
        visitors = materialize(
            routes.selectExpr("visitorid AS id", factors_expr, "blocks")
        )
        for _ in range(settings.iterations):
            items = solve_items(visitors)
            visitors = solve_visitors(items)
    factor_dfs = {"visitorid": visitors, "itemid": items}
    return [df.selectExpr(f"id AS {key}", "factors") for key, df in factor_dfs.items()]


def _alternate_with_mllib(pairs: DataFrame, settings: AlsSettings) -> list[DataFrame]:
    sc = pairs.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(pairs.sparkSession))
    ids = pairs.unpivot([], ["visitorid", "itemid"], "side", "key").distinct()
    indexed_ids = add_row_index(ids, ["side", "key"], "id")
    blocks = max(_MIN_BLOCKS, math.ceil(pairs.count() / MLLIB_BLOCK_PAIRS))
    id_mappings = [
        indexed_ids.filter(col("side") == side).selectExpr(
            f"key AS {side}", "int(id) AS id"
        )
        for side in ("visitorid", "itemid")
    ]
    ratings = join_dimension(
        pairs, id_mappings[0].withColumnRenamed("id", "user"), "visitorid"
    )
    ratings = join_dimension(
        ratings, id_mappings[1].withColumnRenamed("id", "item"), "itemid"
    )
    model = ALS(
        rank=settings.factors,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        alpha=settings.confidence,
        seed=settings.seed,
        implicitPrefs=True,
        ratingCol="score",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    ).fit(materialize(ratings.select("user", "item", "score")))
    return [
        id_mapping.join(features, "id").selectExpr(
            id_mapping.columns[0], "CAST(features AS array<double>) AS factors"
        )
        for id_mapping, features in zip(
            id_mappings, (model.userFactors, model.itemFactors)
        )
    ]


def fit_als(pairs: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit an ALS model without biases to distinct scored pairs; visitor factors are solved last."""
    solvers = {"joins": _alternate_with_joins, "mllib": _alternate_with_mllib}
    factor_dfs = solvers[settings.solver](pairs, settings)
    return FactorModel(*(df.withColumn("bias", lit(0.0)) for df in factor_dfs))
