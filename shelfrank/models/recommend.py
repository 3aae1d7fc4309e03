"""Top-k recommendations, item similarity and reranking based on factor tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    expr,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from shelfrank.functions.numeric import stable_sum
from shelfrank.functions.vectors import dot
from shelfrank.models.catalogue import Catalogue
from shelfrank.models.factors import FactorModel
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.lists import pack_lists, explode_lists
from shelfrank.operators.ordering import top_k_per_group
from shelfrank.operators.popularity import item_popularity, most_popular
from shelfrank.sources.scratch import materialize


def recommend_for_all_targets(
    model: FactorModel,
    targets: DataFrame,
    candidates: DataFrame,
    train: DataFrame,
    k: int,
) -> DataFrame:
    """Return a packed list of ``k`` candidates (all, if fewer) for each of the distinct targets.

    Candidates that the model cannot score are appended in id order. Unknown targets fall back to
    the items with the most visitors in the ``train`` pairs. Neither case produces ``scores``.
    """
    catalogue = Catalogue(model.for_items(candidates))
    personalised = catalogue.top_items(model.for_visitors(targets), k)
    if catalogue.size < k:
        unscored = candidates.join(model.items, "itemid", "left_anti").orderBy("itemid")
        padding = unscored.limit(k - catalogue.size).agg(
            sort_array(collect_list("itemid"))
        )
        personalised = personalised.withColumn(
            "itemids", concat("itemids", padding.scalar())
        )
    popularity = candidates.join(item_popularity(train), "itemid", "left").fillna(0)
    fallback = targets.join(model.visitors, "visitorid", "left_anti").withColumn(
        "itemids", most_popular(popularity, k)["itemid"]
    )
    return personalised.unionByName(fallback, allowMissingColumns=True)


def _prune_cold_items(items: DataFrame, k: int) -> DataFrame:
    """Limit cold items to the ``k`` smallest ids per category, as they tie within a category."""
    cold_items = top_k_per_group(
        items.filter("cold"), ["category"], ["itemid"], k
    ).drop("rank")
    return items.filter("NOT cold").unionByName(cold_items)


def rank_hybrid_items(
    visitors: DataFrame, hybrid_items: DataFrame, k: int
) -> DataFrame:
    """Rank ``FactorModel.hybrid_items`` for each visitor, with ``category`` and ``cold``."""
    items = materialize(hybrid_items)
    ranked = explode_lists(
        Catalogue(_prune_cold_items(items, k)).top_items(visitors, k)
    )
    return join_dimension(
        ranked, items.select("itemid", "category", "cold"), "itemid", "left"
    )


def find_similar_items(items: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar other items for each item by dot product, ignoring biases."""
    vectors = items.withColumn("bias", lit(0.0))
    # Fetch k + 1 because an item often, but not always, appears in its own top k.
    lists = Catalogue(vectors).top_items(
        vectors.withColumnRenamed("itemid", "visitorid"), k + 1
    )
    similar_expr = f"slice(filter(arrays_zip(itemids, scores), e -> e.itemids != visitorid), 1, {k})"
    entries = lists.selectExpr(
        "visitorid AS itemid", f"posexplode({similar_expr}) AS (pos, entry)"
    )
    return entries.selectExpr(
        "itemid",
        "pos + 1 AS rank",
        "entry.itemids AS similar_itemid",
        "entry.scores AS similarity",
    )


def rerank(packed_lists: DataFrame, history: DataFrame, items: DataFrame) -> DataFrame:
    """Rerank packed lists by each item's summed dot products with the visitor's ``history`` items.

    ``history`` holds distinct pairs. Missing vectors count as zero, and ties keep their order.
    """
    vectors = items.select("itemid", "factors")
    num_factors = (vectors.select(size("factors")).first() or [1])[0]
    profile_col = array(
        *(stable_sum(f"factors[{i}]") for i in range(num_factors))
    ).alias("taste")
    profiles = (
        join_dimension(history, vectors, "itemid").groupBy("visitorid").agg(profile_col)
    )
    entries = explode_lists(packed_lists.join(profiles, "visitorid", "left"), "taste")
    score = zeroifnull(dot("taste", "factors"))
    scored = join_dimension(entries, vectors, "itemid", "left").withColumn(
        "score", score
    )
    return pack_lists(
        scored.withColumn("rank", expr("struct(0 - score AS lack, rank)"))
    )
