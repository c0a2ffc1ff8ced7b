"""Per-arm KPIs computed from ``buyers``, the output of ``aggregate_buyer_totals``.

Members without orders are excluded. Outliers and duplicate records are included.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    zeroifnull,
)

from ablens.functions.measures import (
    avg_amount,
    percentage,
    revenue,
    revenue_per_order,
    rounded_money,
    rounded_ratio,
    summed_totals,
)
from ablens.operators.buyers import is_repeat
from ablens.plans.scratch import materialize


def arm_scorecard(buyers: DataFrame) -> DataFrame:
    """Compute revenue, repeat purchase, order gap and weekend metrics in a single aggregation."""
    return _aggregate_arm_totals(buyers).select(
        "arm",
        "users",
        "orders",
        revenue(),
        revenue_per_order(),
        *_per_user_metrics(),
        _avg_gap_days(),
        *_weekend_metrics(),
    )


def arm_kpis(buyers: DataFrame) -> DataFrame:
    """Return ``arm, users, orders, revenue, revenue_per_order``."""
    return _aggregate_arm_totals(buyers).select(
        "arm", "users", "orders", revenue(), revenue_per_order()
    )


def arm_user_kpis(buyers: DataFrame) -> DataFrame:
    """Return ``arm, repeat_pct, orders_per_user, revenue_per_user``.

    ``revenue_per_user`` only includes buyers with a non-null amount.
    """
    return _aggregate_arm_totals(buyers).select("arm", *_per_user_metrics())


def arm_order_gap(buyers: DataFrame) -> DataFrame:
    """Return ``arm, gaps, avg_gap_days``, with gaps defined as in ``compute_order_gaps``.

    Gaps are pooled per arm, so frequent buyers carry more weight.
    """
    return _aggregate_arm_totals(buyers).select("arm", "gaps", _avg_gap_days())


def weekend_share(buyers: DataFrame) -> DataFrame:
    """Return ``arm, weekend_orders, weekend_pct``: rows with a weekend timestamp, as a percentage of orders."""
    return _aggregate_arm_totals(buyers).select("arm", *_weekend_metrics())


def weekday_weekend_split(buyers: DataFrame) -> DataFrame:
    """Count weekday and weekend orders per arm, with percentages rounded to one decimal place.

    Orders without a timestamp count as weekday orders.
    """
    totals = _aggregate_arm_totals(buyers).withColumn(
        "weekday_orders", col("orders") - col("weekend_orders")
    )
    return totals.select(
        "arm",
        "orders",
        "weekday_orders",
        "weekend_orders",
        percentage("weekday_orders", "orders", digits=1).alias("weekday_pct"),
        percentage("weekend_orders", "orders", digits=1).alias("weekend_pct"),
    )


def compute_experiment_totals(buyers: DataFrame) -> DataFrame:
    """Sum ``users, orders`` across arms into a single row. A customer in two arms counts twice."""
    return buyers.agg(
        count("*").alias("users"), zeroifnull(F.sum("orders")).alias("orders")
    )


def arm_shares(buyers: DataFrame) -> DataFrame:
    """Return each arm's buyers and orders as counts and as percentages of ``compute_experiment_totals``."""
    arm_totals = materialize(
        _aggregate_arm_totals(buyers).select(
            "arm", "users", "orders", "amounts", "cents"
        )
    )
    with_grand_totals = arm_totals.withColumns(
        {
            f"total_{name}": arm_totals.select(F.sum(name)).scalar()
            for name in ("users", "orders")
        }
    )
    return with_grand_totals.select(
        "arm",
        "users",
        percentage("users", "total_users").alias("users_pct"),
        "orders",
        percentage("orders", "total_orders").alias("orders_pct"),
        avg_amount(),
        revenue(),
        "total_users",
        "total_orders",
    )


def _aggregate_arm_totals(buyers: DataFrame) -> DataFrame:
    """Compute the per-arm aggregates shared by these KPIs. Spark prunes any that a report does not select.

    Gaps need no sort because a customer's gaps sum to the days between their first and last order.
    For a customer in multiple arms, each order appears once per arm, sorted by arm: the first arm
    gets the actual gaps, and every other arm gets a gap of 0 for each timestamped row.
    """
    is_first_arm = col("arm") == F.min("arm").over(Window.partitionBy("customer_id"))
    first_arm_flag = col("first_arm")
    return (
        buyers.withColumn("first_arm", is_first_arm.cast("int"))
        .groupBy("arm")
        .agg(
            count("*").alias("users"),
            count("cents").alias("paying_users"),
            count_if(is_repeat()).alias("repeat_users"),
            *summed_totals(),
            F.sum("weekend_orders").alias("weekend_orders"),
            F.sum(greatest(col("timed") - first_arm_flag, lit(0))).alias("gaps"),
            F.sum(datediff("last_at", "first_at") * first_arm_flag).alias("gap_days"),
        )
    )


def _per_user_metrics() -> list[Column]:
    return [
        percentage("repeat_users", "users").alias("repeat_pct"),
        rounded_ratio("orders", "users").alias("orders_per_user"),
        rounded_money("cents", "paying_users").alias("revenue_per_user"),
    ]


def _avg_gap_days() -> Column:
    return rounded_ratio("gap_days", "gaps").alias("avg_gap_days")


def _weekend_metrics() -> list[Column]:
    return [
        col("weekend_orders"),
        percentage("weekend_orders", "orders").alias("weekend_pct"),
    ]
