"""Distributed training with the WARP ranking loss (Weston, Bengio and Usunier, 2011).

WARP suits this problem because the log contains only positive feedback and only the top-ranked
items are shown. With item categories, training produces the hybrid model, in which an item's vector
is the sum of its own vector and its category's (Kula, 2015).

Pairs are hash-partitioned by visitor into blocks of bounded size. Each epoch takes two shuffles.
The first sends each block its pairs and copies of the vectors they need, and the blocks train in
parallel. The second groups the updates by vector and merges them. A promoted item is therefore
trained by all blocks at once, no task processes more than one block, and no vector is collected to
the driver.

Each block samples negatives from the items in its own pairs. A separate, fixed sample per block
would let the model minimise the loss by memorising the samples instead of learning visitor
preferences. On a warm start, the pairs may cover few of the known items, so each block receives one
extra item, sampled from all known items, for every possible trial of every pair in every epoch.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from shelfrank.functions.parcels import PACKED_RECORDS_SCHEMA
from shelfrank.models import warp_stages as stages
from shelfrank.models.factors import FactorModel
from shelfrank.models.warp_stages import CATEGORY, ITEM, VISITOR
from shelfrank.models.warp_step import WarpSettings
from shelfrank.operators.joins import with_hot_key_count, join_dimension
from shelfrank.operators.ordering import build_id_index
from shelfrank.session import configured
from shelfrank.sources.folder import Folder
from shelfrank.sources.run import load_or_build_table
from shelfrank.sources.scratch import (
    materialize,
    shuffle_cleanup,
    new_scratch_path,
    scratch_scope,
)

MIN_BLOCKS = 4
BLOCK_PAIRS = 1_000_000
# Visitors with more pairs than this are salted across several blocks.
VISITOR_PAIRS = 5_000
# A Spark job retains its shuffle files until it ends, so cap the total pairs processed across its
# epochs. Each job runs at least one epoch. This does not affect the result.
JOB_PAIRS = 15_000_000

# Training output and warm-start input: factors, bias and squared gradients per vector.
PARAMETERS_SCHEMA = "kind int, id bigint, numbers array<float>"

# The default Parquet codec only compresses repeated sequences, which learned weights lack.
_ZSTD_WRITE_CONFIG = {"spark.sql.parquet.compression.codec": "zstd"}


def _choose_block_count(
    pairs: int, known_item_count: int, settings: WarpSettings
) -> int:
    """Choose the block count from the data alone, so the model is reproducible on any cluster.

    The count doubles whenever the pair count quadruples, until blocks reach ``BLOCK_PAIRS``. The
    same limit applies to the number of known items sampled per block.
    """
    doublings = max(0, pairs.bit_length() - 20) // 2
    trials = (
        settings.epochs * settings.max_trials if known_item_count > BLOCK_PAIRS else 1
    )
    return settings.blocks or max(
        MIN_BLOCKS << doublings, math.ceil(pairs * trials / BLOCK_PAIRS)
    )


def _prepare_positives(
    pairs: DataFrame, blocks: int, settings: WarpSettings
) -> DataFrame:
    """Assign a block and a sample weight to each pair."""
    salt = f"pmod(xxhash64(itemid), coalesce(ceil(busy_pairs / {VISITOR_PAIRS}), 1))"
    # Scores span orders of magnitude; log scaling keeps one purchase from outweighing all views.
    weight = "1 + ln(greatest(score, 1)) / 10" if settings.weighted else "1"
    return with_hot_key_count(
        pairs, "visitorid", VISITOR_PAIRS, "busy_pairs"
    ).selectExpr(
        f"int((pmod(xxhash64(visitorid), {blocks}) + {salt}) % {blocks}) AS block",
        "visitorid",
        "itemid",
        f"float({weight}) AS weight",
    )


def _sample_negatives(
    positives: DataFrame,
    known_items: DataFrame,
    known_count: int,
    settings: WarpSettings,
) -> DataFrame:
    """Sample known items as negatives for each block, one draw per pair, trial and epoch."""
    trials = explode(sequence(lit(1), lit(settings.epochs * settings.max_trials)))
    item_index = f"pmod(xxhash64(visitorid, itemid, try, {settings.seed}L), {known_count}) AS place"
    sampled = (
        positives.withColumn("try", trials).selectExpr("block", item_index).distinct()
    )
    return join_dimension(
        sampled, build_id_index(known_items, "itemid", "place"), "place"
    ).drop("place")


def _fetch_initial_vectors(samples: DataFrame, start: DataFrame) -> DataFrame:
    """Look up the vectors that each block needs and that already exist in ``start``."""
    id_columns = stages.ID_COLUMNS
    required_ids = samples.selectExpr(
        "block", f"posexplode(array({', '.join(id_columns.values())})) AS (kind, id)"
    )
    vectors = join_dimension(
        required_ids.distinct(), start.hint("merge"), ["kind", "id"]
    )
    id_exprs = (
        f"IF(kind = {kind}, id, NULL) AS {name}" for kind, name in id_columns.items()
    )
    return vectors.selectExpr("block", "numbers", *id_exprs)


def _prepare_blocks(
    samples: DataFrame,
    item_categories: DataFrame | None,
    start: DataFrame | None,
    blocks: int,
    settings: WarpSettings,
) -> DataFrame:
    """Build the packed records of each block's pairs and initial vector copies."""
    if item_categories is None:
        samples = samples.selectExpr("*", "bigint(NULL) AS category_id")
    else:
        category_ids = item_categories.selectExpr(
            "itemid", "xxhash64(category) AS category_id"
        )
        samples = join_dimension(samples, category_ids, "itemid", "left")
    samples = samples.selectExpr("*", "CAST(array() AS array<float>) AS numbers")
    if start is not None:
        samples = samples.unionByName(
            _fetch_initial_vectors(samples, start), allowMissingColumns=True
        )
    prepare = partial(stages.prepare_block, settings=settings)
    return samples.repartitionById(blocks, "block").mapInArrow(
        prepare, PACKED_RECORDS_SCHEMA
    )


def _epoch(
    parcels: DataFrame, blocks: int, item_count: int, settings: WarpSettings, epoch: int
) -> DataFrame:
    """Train one epoch on packed pairs and vector copies; return updates partitioned by vector."""
    size_kwargs = {"catalogue_size": item_count, "partitions": blocks}
    return (
        parcels.repartitionById(blocks, "destination")
        .mapInArrow(
            partial(stages.learn_block, settings=settings, epoch=epoch, **size_kwargs),
            PACKED_RECORDS_SCHEMA,
        )
        .repartitionById(blocks, "destination")
    )


def _run_epochs(
    prepared: DataFrame,
    checkpoint_dir: Folder,
    blocks: int,
    item_count: int,
    epochs_per_job: int,
    settings: WarpSettings,
) -> DataFrame:
    """Resume from the latest checkpoint and return the final epoch's saved vectors."""
    spark = prepared.sparkSession
    merge, distribute, merge_and_distribute = (
        partial(stage, settings=settings)
        for stage in (stages.merge_steps, stages.deal_copies, stages.merge_and_deal)
    )
    is_copy = col("content") == stages.COPIES
    block_pairs = prepared.filter(~is_copy)
    copies = prepared.filter(is_copy)
    saved_epochs = (int(name.removeprefix("epoch-")) for name in checkpoint_dir.names())
    if last_saved_epoch := max(
        epoch for epoch in saved_epochs if epoch <= settings.epochs
    ):
        vectors = spark.read.parquet(
            (checkpoint_dir / f"epoch-{last_saved_epoch}").path
        )
        copies = vectors.mapInArrow(distribute, PACKED_RECORDS_SCHEMA)
    for epoch in range(last_saved_epoch + 1, settings.epochs + 1):
        updates = _epoch(block_pairs.union(copies), blocks, item_count, settings, epoch)
        if epoch % settings.save_every == 0 or epoch == settings.epochs:
            write = (checkpoint_dir / f"epoch-{epoch}").publish_table
        elif epoch - last_saved_epoch >= epochs_per_job:
            write = materialize
        else:
            copies = updates.mapInArrow(merge_and_distribute, PACKED_RECORDS_SCHEMA)
            continue
        vectors = write(updates.mapInArrow(merge, stages.VECTORS))
        last_saved_epoch = epoch
        copies = vectors.mapInArrow(distribute, PACKED_RECORDS_SCHEMA)
    return vectors


def train(
    pairs: DataFrame,
    settings: WarpSettings,
    checkpoint_dir: Folder | None = None,
    item_categories: DataFrame | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Run the epochs not yet checkpointed and return the parameters as ``PARAMETERS_SCHEMA``.

    ``pairs`` has distinct ``visitorid`` and ``itemid`` pairs, plus ``score`` for weighted training.
    ``start`` provides warm-start parameters; its items are also sampled as negatives.
    """
    spark = pairs.sparkSession
    item_refs = pairs.selectExpr("itemid", "true AS is_pair")
    if start is not None:
        known_items = start.filter(f"kind = {ITEM}").selectExpr(
            "id AS itemid", "false AS is_pair"
        )
        item_refs = item_refs.union(known_items)
    pair_count, known_count, item_count = item_refs.selectExpr(
        "count_if(is_pair)", "count_if(NOT is_pair)", "count(DISTINCT itemid)"
    ).first()
    if not pair_count:
        return spark.createDataFrame([], PARAMETERS_SCHEMA)

    checkpoint_dir = checkpoint_dir or Folder(spark, new_scratch_path(spark, "epochs"))
    if not (block_count_file := checkpoint_dir / "_blocks").exists():
        block_count_file.publish_text(
            str(_choose_block_count(pair_count, known_count, settings))
        )
    blocks = int(block_count_file.read_text())

    def build_blocks() -> DataFrame:
        samples = _prepare_positives(pairs, blocks, settings)
        if known_count:
            negatives = _sample_negatives(samples, known_items, known_count, settings)
            samples = samples.unionByName(negatives, allowMissingColumns=True)
        return _prepare_blocks(samples, item_categories, start, blocks, settings)

    with scratch_scope(spark), shuffle_cleanup(spark), configured(
        spark, _ZSTD_WRITE_CONFIG
    ):
        prepared = load_or_build_table(checkpoint_dir / "epoch-0", build_blocks)
        epochs_per_job = JOB_PAIRS // pair_count
        vectors = _run_epochs(
            prepared, checkpoint_dir, blocks, item_count, epochs_per_job, settings
        )
    return vectors.drop("blocks")


def to_model(
    parameters: DataFrame, item_categories: DataFrame | None = None
) -> FactorModel:
    """Convert trained parameters to factor tables."""

    def select_factors(kind: int) -> DataFrame:
        return parameters.filter(f"kind = {kind}").selectExpr(
            f"id AS {stages.ID_COLUMNS[kind]}",
            "CAST(slice(numbers, 1, size(numbers) - 2) AS array<double>) AS factors",
            "double(element_at(numbers, -2)) AS bias",
        )

    if item_categories is None:
        return FactorModel(select_factors(VISITOR), select_factors(ITEM))
    category_names = item_categories.selectExpr(
        "xxhash64(category) AS category_id", "category"
    ).distinct()
    category_factors = category_names.join(
        select_factors(CATEGORY), "category_id"
    ).drop("category_id")
    return FactorModel(select_factors(VISITOR), select_factors(ITEM), category_factors)


def fit_warp(
    pairs: DataFrame,
    settings: WarpSettings = WarpSettings(),
    checkpoint_dir: Folder | None = None,
    item_categories: DataFrame | None = None,
) -> FactorModel:
    """Fit the collaborative model, or the hybrid model if ``item_categories`` is given.

    Visitor biases do not affect item ranking, so they remain zero under this loss.
    """
    return to_model(
        train(pairs, settings, checkpoint_dir, item_categories), item_categories
    )
