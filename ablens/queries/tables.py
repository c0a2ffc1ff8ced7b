"""Accessors for the experiment's source tables, plus campaign dates and arm labels."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ablens.inference.design import ExperimentDesign
from ablens.operators.buyers import aggregate_buyer_totals
from ablens.operators.cohorts import get_arm_members, attach_arm, select_assignments
from ablens.operators.orders import standardize_orders, replace_order_id_with_flag
from ablens.sources.archives import unpack_csv
from ablens.sources.schemas import ASSIGNMENT_SCHEMA, TABLE_SCHEMAS
from ablens.streaming.base import FileStreamSource

COUPON = ExperimentDesign(start=date(2024, 1, 1), target="target", control="control")
SECOND_COUPON = ExperimentDesign(
    start=date(2024, 3, 1), target="target", control="control"
)
SECOND_COUPON_END = date(2024, 3, 31)


@dataclass(frozen=True)
class Tables:
    """Reader for a directory with one ``<name>.parquet`` file or folder per table in ``sources.schemas.TABLE_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feed(self, name: str) -> FileStreamSource:
        """Return a table as a streaming source. Uses a glob because a stream's path cannot be a single file."""
        return FileStreamSource(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )

    def orders(self, time_zone: str = "UTC") -> DataFrame:
        """Return all order records with standardized column names."""
        return standardize_orders(self.read("food_orders"), time_zone)

    def assignments(self) -> DataFrame:
        """Return the arm assignments, including duplicates and nulls."""
        return select_assignments(self.read("ab_assignments"))

    def members(self) -> DataFrame:
        """Return the distinct (customer, arm) pairs."""
        return get_arm_members(self.assignments())

    def second_members(self) -> DataFrame:
        """Load the second campaign's members from its assignment archives."""
        return get_arm_members(
            select_assignments(
                unpack_csv(self.read("assignment_archives"), ASSIGNMENT_SCHEMA).rows
            )
        )

    def facts(self, time_zone: str = "UTC") -> DataFrame:
        """Return members' orders with their arm, for reports that need order counts but not order IDs."""
        return attach_arm(
            replace_order_id_with_flag(self.orders(time_zone)), self.members()
        )

    def buyers(self, *group_cols: str) -> DataFrame:
        """Aggregate totals for each member who placed an order."""
        return aggregate_buyer_totals(self.orders(), self.members(), group_cols)

    def history(self) -> DataFrame:
        """Return each target and control member's activity before and after the coupon campaign started."""
        return COUPON.history(self.orders(), self.members())
