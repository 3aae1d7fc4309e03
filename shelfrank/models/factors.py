"""Factor model tables. Every trainer outputs this format, so scoring works with any of them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfrank.functions import vectors
from shelfrank.operators.joins import join_dimension
from shelfrank.sources.folder import Folder
from shelfrank.sources.readers import read_parquet

_FACTOR_FIELDS = "factors array<double>, bias double"
ITEM_FACTORS_SCHEMA = f"itemid bigint, {_FACTOR_FIELDS}"
_TABLES = {
    "visitors": ("visitor_factors.parquet", f"visitorid bigint, {_FACTOR_FIELDS}"),
    "items": ("item_factors.parquet", ITEM_FACTORS_SCHEMA),
    "categories": ("category_factors.parquet", f"category string, {_FACTOR_FIELDS}"),
}


@dataclass(frozen=True)
class FactorModel:
    """Tables of id, ``factors`` and ``bias``. Score is the dot product plus both biases."""

    visitors: DataFrame
    items: DataFrame
    categories: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model from a folder; the category table is optional."""
        folder = Folder(spark, path)
        return cls(
            **{
                field: read_parquet(spark, (folder / filename).path, schema)
                for field, (filename, schema) in _TABLES.items()
                if field != "categories" or (folder / filename).exists()
            }
        )

    def save(self, path: str) -> None:
        """Write the tables to a new folder atomically."""

        def write(staging_path: str) -> None:
            for field, (filename, _) in _TABLES.items():
                if (table := getattr(self, field)) is not None:
                    table.write.parquet(f"{staging_path}/{filename}")

        Folder(self.visitors.sparkSession, path).publish(write)

    def for_visitors(self, visitors: DataFrame) -> DataFrame:
        """Filter the visitor factors to the given distinct ``visitors``, ignoring unknown ids."""
        return self.visitors.join(visitors, "visitorid", "left_semi")

    def for_items(self, items: DataFrame) -> DataFrame:
        """Filter the item factors to the given distinct ``items``, ignoring unknown ids."""
        return self.items.join(items, "itemid", "left_semi")

    def hybrid_items(self, item_categories: DataFrame) -> DataFrame:
        """Sum each item's factors and bias with those of its category.

        If only one side exists, it is used as is. ``cold`` flags items with no item-level factors.
        """
        category_factors = self.categories.toDF(
            "category", "shared_factors", "shared_bias"
        )
        item_category_factors = join_dimension(
            item_categories, category_factors, "category"
        )
        return self.items.join(item_category_factors, "itemid", "full").select(
            "itemid",
            vectors.add("factors", "shared_factors").alias("factors"),
            expr("zeroifnull(bias) + zeroifnull(shared_bias) AS bias"),
            "category",
            col("factors").isNull().alias("cold"),
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` to each visitor-item pair, dropping unknown visitors and items."""
        joined = join_dimension(
            pairs, self.visitors.toDF("visitorid", "taste", "offset"), "visitorid"
        )
        joined = join_dimension(
            joined, self.items.select("itemid", "factors", "bias"), "itemid"
        )
        score = vectors.dot("taste", "factors") + col("offset") + col("bias")
        return joined.select(*pairs.columns, score.alias("score"))


def load_or_train_model(
    folder: Folder, train: Callable[[], FactorModel]
) -> FactorModel:
    """Load the model from ``folder``, training and saving it first if it does not exist."""
    if not folder.exists():
        train().save(folder.path)
    return FactorModel.load(folder.spark, folder.path)
