"""Access to the shop's tables, each stored as a Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.inputs import load_category_rows
from shelfrank.models.factors import FactorModel
from shelfrank.operators.cleaning import EVENT_COLUMNS, clean_events, distinct_visitors
from shelfrank.sources import readers
from shelfrank.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class ShopTables:
    """Lazy views of the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def job_arguments(self, *tables: str) -> tuple:
        """Return a job's leading arguments: the session, input paths and a new scratch output path."""
        return self.spark, *map(self.path, tables), new_scratch_path(self.spark, "job")

    @property
    def raw_events(self) -> DataFrame:
        """The raw event log."""
        return readers.read_events(self.spark, self.path("visitor_events"))

    @property
    def events(self) -> DataFrame:
        """The cleaned events, without the transaction ID column."""
        return clean_events(self.raw_events).select(EVENT_COLUMNS)

    @property
    def items(self) -> DataFrame:
        """The distinct item IDs in the cleaned events."""
        return self.events.select("itemid").distinct()

    @property
    def category_rows(self) -> DataFrame:
        """The category rows of the property change log."""
        return load_category_rows(self.spark, self.path("item_properties"))

    @property
    def target_rows(self) -> DataFrame:
        """The target visitor rows, including duplicates."""
        return readers.read_target_visitors(self.spark, self.path("target_visitors"))

    @property
    def targets(self) -> DataFrame:
        """The distinct visitors to generate recommendations for."""
        return distinct_visitors(self.target_rows)

    @property
    def list_lines(self) -> DataFrame:
        """The rows of the published wide-format recommendation file."""
        return readers.read_wide_lists(self.spark, self.path("served_lists"))

    @property
    def model(self) -> FactorModel:
        """The stored factor model."""
        return FactorModel.load(self.spark, self.data_dir)

    @property
    def candidate_model(self) -> FactorModel:
        """The stored factor model, restricted to items in the cleaned events."""
        model = self.model
        return FactorModel(model.visitors, model.for_items(self.items))
