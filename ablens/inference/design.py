"""Two-arm experiment design and per-member activity in the pre- and post-periods."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from ablens.functions.measures import to_cents
from ablens.functions.times import date_literal

RECENT_DAYS = 28


@dataclass(frozen=True)
class ExperimentDesign:
    """The treatment start date and the labels of the target (treated) and control arms."""

    start: date
    target: str = "target"
    control: str = "control"

    def sides(self) -> dict[str, Column]:
        """Return a membership predicate for each arm, keyed by ``target`` and ``control``."""
        arm = col("arm")
        return {"target": arm == self.target, "control": arm == self.control}

    def compared(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the target or control arm."""
        return df.filter(col("arm").isin(self.target, self.control))

    def history(self, orders: DataFrame, members: DataFrame) -> DataFrame:
        """Run ``build_member_history`` for the two arms, using the start date as the cutoff."""
        return build_member_history(orders, self.compared(members), self.start)


def build_member_history(
    orders: DataFrame, members: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate timestamped orders, split at ``cutoff``, into one row per member, including non-buyers.

    ``row_count``, ``orders`` (rows with an id) and ``cents`` cover the cutoff date onward. ``prior_rows``,
    ``prior_orders`` and ``prior_cents`` cover the pre-period, and ``recent_rows`` its last four weeks.
    All default to 0. ``idle_days`` counts days from the last prior order to the cutoff, or is null if there is none.
    """
    days_before = col("days_before")
    is_pre_period = days_before > 0
    is_post_period = days_before <= 0
    order_id, cents = col("order_id"), to_cents()
    totals = {
        "row_count": count_if(is_post_period),
        "orders": count(when(is_post_period, order_id)),
        "cents": F.sum(when(is_post_period, cents)),
        "prior_rows": count_if(is_pre_period),
        "prior_orders": count(when(is_pre_period, order_id)),
        "prior_cents": F.sum(when(is_pre_period, cents)),
        "recent_rows": count_if(days_before.between(1, RECENT_DAYS)),
    }
    customer_totals = (
        orders.withColumn("days_before", datediff(date_literal(cutoff), "ordered_at"))
        .groupBy("customer_id")
        .agg(
            *[total.alias(name) for name, total in totals.items()],
            F.min(when(is_pre_period, days_before)).alias("idle_days"),
        )
    )
    return members.join(customer_totals, "customer_id", "left").fillna(0, list(totals))
