"""Exact ranking against the full catalogue without a visitor-item cross join.

Items are sorted by descending factor norm plus bias and split into blocks of bounded size. The
first (head) block is broadcast; for most catalogues it is the only one. A dot product cannot
exceed the product of the two norms, so a visitor is shuffled only to the remaining (tail) blocks
that can affect its result. These are scored in tiles, each of which streams many visitors against
one packed copy of a block.

Every visitor row has a ``bar`` column: the score threshold below which items can be pruned.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import find_run_starts
from shelfrank.functions.vectors import dot
from shelfrank.models.item_block import ItemBlock
from shelfrank.operators.joins import (
    collect_if_small,
    with_hot_key_count,
    join_dimension,
    get_parallelism,
    repartition_across_cluster,
)
from shelfrank.operators.lists import pack_lists, explode_lists
from shelfrank.operators.ordering import top_k_items, add_row_index
from shelfrank.sources.scratch import materialize

# A block takes 24 MB with 10 factors. Above BLOCK_FACTORS it holds fewer items, capped at 68 MB.
BLOCK_ITEMS = 250_000
BLOCK_FACTORS = 32
# Maximum visitor rows scored against one copy of a block. The task streams them in batches.
TILE_ROWS = 1_000_000
MIN_TILE_ROWS = 50_000
_ITEMS_PER_PACKED_ROW = 4096
# Top-k lists are much larger than their input rows, so limit the output batch size.
_LISTS_PER_BATCH = 1024

Kernel = Callable[[ItemBlock, pa.RecordBatch], pa.RecordBatch]

_LISTS_SCHEMA = "visitorid bigint, itemids array<bigint>, scores array<double>"
_RANK_COUNTS_SCHEMA = "visitorid bigint, itemid bigint, bar double, higher bigint, equal bigint, ahead bigint"
_NO_THRESHOLD_SQL = "double('-inf')"
_EMPTY_ARRAY_SQL = "CAST(array() AS array<bigint>)"
_BOUND_AGGREGATES = [
    "max(length) AS top_length",
    "max(bias) AS top_bias",
    "max(length + bias) AS top_sum",
    "max(abs(bias)) AS widest_bias",
]


def _get_row_key(df: DataFrame) -> list[str]:
    """Return the partition key: ``visitorid``, plus ``share`` (if present) to bound group size."""
    return [name for name in ("visitorid", "share") if name in df.columns]


def _split_large_visitors(pairs: DataFrame, max_pairs: int) -> DataFrame:
    """Add a ``share`` salt that splits visitors with more than ``max_pairs`` by ``own_block``.

    Other visitors keep all their pairs in one group, so each item is scored only once for them.
    """
    counted = with_hot_key_count(pairs, "visitorid", max_pairs, "busy_pairs")
    return counted.selectExpr(
        *pairs.columns, "IF(busy_pairs IS NULL, 0, own_block) AS share"
    )


def _split_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, Iterator]]:
    """Yield ``(is_items, batches)`` from sorted input: each tile's items, then its visitors."""
    keys = "block", "tile", "is_items"

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = [
            find_run_starts(batch[key].to_numpy(zero_copy_only=False)) for key in keys
        ]
        return (
            batch[a:b] for a, b in pairwise(np.unique(np.hstack([*starts, len(batch)])))
        )

    def get_key(batch: pa.RecordBatch) -> list:
        return [batch[key][0].as_py() for key in keys]

    for (*_, is_items), group in groupby(
        chain.from_iterable(map(split_by_key, batches)), get_key
    ):
        yield is_items, group


def _unpack_items(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, with ``member`` (its id), ``factors`` and ``bias``.

    Spark sizes batches by row count, so one batch of packed items could hold several whole blocks.
    """
    df = df.withColumn("item", explode_outer("items")).drop("items")
    # Long runs of null arrays are very slow to convert to Arrow, so use empty arrays instead.
    array_columns = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    columns = {name: coalesce(name, array()) for name in array_columns}
    columns |= {name: coalesce(f"item.{name}", name) for name in ("factors", "bias")}
    return df.withColumns(columns | {"member": col("item.itemid")}).drop("item")


def _build_item_block(batches: Iterator[pa.RecordBatch]) -> ItemBlock:
    # Copy the item columns so the allocation they share with the other columns can be freed.
    copies = (
        pa.concat_batches([batch.select(["member", "factors", "bias"])])
        for batch in batches
    )
    block = ItemBlock(
        pa.Table.from_batches(copies).rename_columns({"member": "itemid"})
    )
    pa.default_memory_pool().release_unused()
    return block


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int | None
) -> Iterator[pa.RecordBatch]:
    """Drop empty batches and split the rest into batches of at most ``max_rows``, if given."""
    for batch in filter(len, batches):
        size = max_rows or len(batch)
        yield from (batch[start : start + size] for start in range(0, len(batch), size))


def _plan_tiles(df: DataFrame, num_partitions: int) -> tuple[DataFrame, int]:
    """Return each block's number of ``tiles`` and ``first`` tile id, plus the total task count.

    Tiles are numbered consecutively and assigned to tasks round-robin. Only small tiles share a
    task, to avoid stragglers.
    """
    # Collects one row per block, regardless of the number of visitors.
    sizes = df.groupBy("block").count().toArrow().sort_by("block")
    counts = sizes["count"].to_numpy()
    # Shrink tiles below the maximum size only if task slots would otherwise be idle.
    tile_rows = min(
        TILE_ROWS, max(MIN_TILE_ROWS, math.ceil(counts.sum() / num_partitions))
    )
    tiles = -(-counts // tile_rows)
    plan = pa.table(
        {"block": sizes["block"], "tiles": tiles, "first": np.cumsum(tiles) - tiles}
    )
    num_tasks = min(
        int(tiles.sum()), max(num_partitions, math.ceil(counts.sum() / MIN_TILE_ROWS))
    )
    return broadcast(df.sparkSession.createDataFrame(plan)), max(num_tasks, 1)


def _apply_kernel_in_tiles(
    df: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each ``block``'s rows and items, up to ``batch_size`` rows per call."""
    num_partitions = get_parallelism(df.sparkSession)
    tile_plan, num_tasks = _plan_tiles(df, num_partitions)
    tile_expr = f"first + pmod(xxhash64({', '.join(_get_row_key(df))}), tiles) AS tile"
    visitors = df.join(tile_plan, "block").selectExpr(*df.columns, tile_expr)
    # Pack each block in parts so that replicating it across tiles is spread over multiple tasks.
    part_id = pmod(
        xxhash64("itemid"), lit(math.ceil(BLOCK_ITEMS / _ITEMS_PER_PACKED_ROW))
    )
    replicated_items = (
        items.join(tile_plan, "block")
        .withColumn("part", part_id)
        .repartition(num_partitions, "block", "part")
        .groupBy("block", "part", "first", "tiles")
        .agg(collect_list(struct("itemid", "factors", "bias")).alias("items"))
        .selectExpr(
            "block", "explode(sequence(first, first + tiles - 1)) AS tile", "items"
        )
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for is_items, group in _split_tile_batches(batches):
            if is_items:
                # Release the previous tile's block first so a task never holds two in memory.
                block = None
                block = _build_item_block(group)
            else:
                yield from (
                    kernel(block, batch) for batch in _split_batches(group, batch_size)
                )

    partitioned = (
        visitors.unionByName(replicated_items, allowMissingColumns=True)
        .withColumn("is_items", isnotnull("items"))
        .repartitionById(num_tasks, expr(f"int(tile % {num_tasks})"))
        .sortWithinPartitions("block", "tile", desc("is_items"), "visitorid")
    )
    return _unpack_items(partitioned).mapInArrow(process_partition, schema)


def _merge_top_k_lists(lists: DataFrame, k: int) -> DataFrame:
    """Merge each visitor's per-block lists into a single list of at most ``k`` items."""
    entries = (
        "zip_with(scores, itemids, (score, id) -> struct(-score AS lack, id, score))"
    )
    top_k = expr(f"IF(size(scores) > {k}, slice(sort_array({entries}), 1, {k}), NULL)")
    return (
        lists.filter("size(itemids) > 0")
        .groupBy("visitorid")
        .agg(collect_list(struct("itemids", "scores")).alias("found"))
        .withColumns({name: flatten(f"found.{name}") for name in ("itemids", "scores")})
        .withColumn("best", top_k)
        .selectExpr(
            "visitorid",
            "coalesce(best.id, itemids) AS itemids",
            "coalesce(best.score, scores) AS scores",
        )
    )


def _rank_items_in_tiles(df: DataFrame, items: DataFrame, k: int) -> DataFrame:
    return _apply_kernel_in_tiles(
        df, items, partial(ItemBlock.top_items, k=k), _LISTS_SCHEMA, _LISTS_PER_BATCH
    )


def top_items_by_block(visitors: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each visitor's top ``k`` items within the same ``block`` as a packed list."""
    df = visitors.selectExpr(
        "*", f"{_NO_THRESHOLD_SQL} AS bar", f"{_EMPTY_ARRAY_SQL} AS seen"
    )
    return _rank_items_in_tiles(df, items, k)


class Catalogue:
    """The ``itemid``, ``factors`` and ``bias`` of all candidates, prepared for ranking."""

    def __init__(self, items: DataFrame):
        spark = items.sparkSession
        items = items.select("itemid", "factors", "bias")
        truncated = items.withColumn(
            "factors", F.slice("factors", 1, BLOCK_FACTORS + 1)
        )
        head = collect_if_small(truncated, BLOCK_ITEMS)
        block_items = BLOCK_ITEMS
        if head is None or (len(head) and len(head["factors"][0]) > BLOCK_FACTORS):
            norm = sqrt(dot("factors", "factors"))
            sort_keys = [expr("length + bias").desc(), "itemid"]
            indexed = add_row_index(
                items.withColumn("length", norm), sort_keys, "place"
            )
            self.size, num_factors = indexed.selectExpr(
                "count(*)", "max(size(factors))"
            ).first()
            block_items = BLOCK_ITEMS * BLOCK_FACTORS // max(num_factors, BLOCK_FACTORS)
            self.items = indexed.selectExpr("*", f"place DIV {block_items} AS block")
            head = self.items.filter("block = 0").select(items.columns).toArrow()
        else:
            self.items = spark.createDataFrame(head, items.schema).selectExpr(
                "*", "0L AS block"
            )
            self.size = head.num_rows
        self.block_items, self.blocks = block_items, math.ceil(self.size / block_items)
        # Build the block once on the driver so workers never hold both it and its source table.
        # Broadcast only its arrays: pickling the object would make executors import its class.
        self._head = spark.sparkContext.broadcast(
            vars(ItemBlock(head)) if len(head) else None
        )

    def close(self) -> None:
        """Release the broadcast block. Call only after all results have been computed."""
        self._head.destroy()

    def _in_head(
        self, df: DataFrame, kernel: Kernel, schema: str, batch_size: int | None = None
    ) -> DataFrame:
        """Apply ``kernel`` to all rows and the head block, up to ``batch_size`` rows per call."""
        head = self._head

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, batch_size):
                yield kernel(ItemBlock.restored(head.value), batch)

        partitioned = repartition_across_cluster(
            df, *_get_row_key(df)
        ).sortWithinPartitions("visitorid")
        return partitioned.mapInArrow(process_partition, schema)

    def _to_tail(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every tail ``block`` whose score upper bound reaches ``bar``."""
        bounds = (
            self.items.filter("block > 0")
            .groupBy("block")
            .agg(*map(expr, _BOUND_AGGREGATES))
        )
        blocks = bounds.agg(collect_list(struct(*bounds.columns))).scalar()
        # An item scores at most own * length + bias (visitor norm * item norm + item bias), which
        # is bounded by a weighted sum of two of the block's maxima.
        bound = "least(own, 1) * b.top_sum + abs(own - 1) * IF(own > 1, b.top_length, b.top_bias)"
        tolerance = "1e-9 * (own * b.top_length + b.widest_bias + abs(bias))"
        candidate_blocks = (
            f"filter(blocks, b -> {bound} + bias + {tolerance} >= bar).block"
        )
        with_bounds = df.withColumns(
            {"blocks": blocks, "own": sqrt(dot("factors", "factors"))}
        )
        return with_bounds.selectExpr(
            *df.columns, f"explode({candidate_blocks}) AS block"
        )

    def _with_seen(self, df: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Add the visitor's ``seen`` items, limited to the row's block to bound the array size."""
        if seen is None:
            return df.withColumn("seen", expr(_EMPTY_ARRAY_SQL))
        with_block = join_dimension(
            seen, self.items.select("itemid", "block"), "itemid"
        )
        seen_ids = with_block.groupBy("visitorid", "block").agg(
            collect_list("itemid").alias("seen")
        )
        joined = df.join(seen_ids, ["visitorid", "block"], "left")
        return joined.withColumn("seen", coalesce("seen", expr(_EMPTY_ARRAY_SQL)))

    def _head_lists(
        self, df: DataFrame, k: int, seen: DataFrame | None, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return each row's top ``k`` head block items as a packed list, with ``keep_cols``."""

        def kernel(block: ItemBlock, batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = block.top_items(batch, k)
            columns = [*lists.columns, *batch.select(keep_cols).columns]
            return pa.record_batch(columns, [*lists.schema.names, *keep_cols])

        fields = (
            f"`{name}` {df.schema[name].dataType.simpleString()}" for name in keep_cols
        )
        queries = self._with_seen(df.selectExpr("*", "0L AS block"), seen)
        return self._in_head(
            queries, kernel, ", ".join([_LISTS_SCHEMA, *fields]), _LISTS_PER_BATCH
        )

    def top_items(
        self,
        visitors: DataFrame,
        k: int,
        seen: DataFrame | None = None,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top ``k`` items for each row of a visitor factor table as a packed list.

        Ties are broken by the smaller item id. ``seen`` holds distinct visitor-item pairs to
        exclude. They are filtered out before top-k selection, so they do not count towards ``k``.
        ``keep_cols`` are passed through to the output, which avoids joining the lists afterwards.

        Full lists are never shuffled. With multiple blocks, the head block sets each visitor's
        score threshold, the tail blocks return the few items that reach it, and these are merged
        with the head block's results at the end.
        """
        if not self.size:
            empty = [
                f"{_EMPTY_ARRAY_SQL} AS itemids",
                "CAST(array() AS array<double>) AS scores",
            ]
            return visitors.selectExpr("visitorid", *empty, *keep_cols)
        passthrough_cols = ["factors", "bias", *keep_cols]
        df = visitors.selectExpr(
            "visitorid", *passthrough_cols, f"{_NO_THRESHOLD_SQL} AS bar"
        )
        if self.blocks > 1:
            threshold = f"coalesce(get(scores, {k - 1}), {_NO_THRESHOLD_SQL}) AS bar"
            head_lists = self._head_lists(df, k, seen, passthrough_cols)
            df = materialize(
                head_lists.selectExpr("visitorid", *passthrough_cols, threshold)
            )
            tail_queries = self._with_seen(self._to_tail(df.drop(*keep_cols)), seen)
            tail_lists = _rank_items_in_tiles(tail_queries, self.items, k)
            df = df.join(
                _merge_top_k_lists(tail_lists, k).hint("merge"), "visitorid", "left"
            )
        return self._head_lists(df, k, seen, keep_cols)

    def standings(
        self, visitors: DataFrame, pairs: DataFrame, max_rank: int | None = None
    ) -> DataFrame:
        """Rank the item of each distinct visitor-item pair among all candidates for that visitor.

        Returns the pair, its ``score``, its 1-based ``rank``, and the counts of ``higher`` and
        ``tied`` candidates, excluding the item itself. Pairs whose visitor or item has no factors
        are dropped.

        The cost is O(pairs * items). If ``max_rank`` is set, a pair skips further blocks once that
        many items rank ahead of it. It is still returned, with null rank and counts.
        """
        item_factors = self.items.selectExpr(
            "itemid",
            "factors AS item_factors",
            "bias AS item_bias",
            "block AS own_block",
        )
        df = join_dimension(pairs.select("visitorid", "itemid"), item_factors, "itemid")
        df = join_dimension(df, visitors, "visitorid")
        score = dot("factors", "item_factors") + col("bias") + col("item_bias")
        df = df.select(
            "visitorid", "itemid", "own_block", "factors", "bias", score.alias("bar")
        )
        kernel, within_cutoff = ItemBlock.count_rivals, lit(True)
        if max_rank is not None:
            kernel = partial(ItemBlock.count_rivals_up_to, limit=max_rank)
            within_cutoff = col("ahead") < max_rank
        if self.blocks <= 1:
            counts = self._in_head(df, kernel, _RANK_COUNTS_SCHEMA)
        else:
            df = _split_large_visitors(materialize(df), self.block_items)
            counts = self._in_head(df, kernel, _RANK_COUNTS_SCHEMA)
            if max_rank is not None:
                counts = materialize(counts)
                df = df.join(
                    counts.filter(within_cutoff), ["visitorid", "itemid"], "left_semi"
                )
            counts = (
                counts.union(
                    _apply_kernel_in_tiles(
                        self._to_tail(df), self.items, kernel, _RANK_COUNTS_SCHEMA
                    )
                )
                .groupBy("visitorid", "itemid", "bar")
                .agg(
                    *(F.sum(name).alias(name) for name in ("higher", "equal", "ahead"))
                )
            )
        exprs = {"rank": "ahead + 1", "higher": "higher", "tied": "equal - 1"}
        rank_cols = (
            when(within_cutoff, expr(sql)).alias(name) for name, sql in exprs.items()
        )
        return counts.select(
            "visitorid", "itemid", col("bar").alias("score"), *rank_cols
        )
