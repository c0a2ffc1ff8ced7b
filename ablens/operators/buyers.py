"""Per-customer aggregates that underlie all customer-level metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    isnotnull,
    lag,
    struct,
    to_date,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from ablens.functions.measures import from_cents, order_totals, revenue, summed_totals
from ablens.functions.times import WEEKEND, is_weekend
from ablens.operators.cohorts import with_arms
from ablens.plans.joins import lookup_join
from ablens.plans.ranks import compute_exact_percentiles, value_counts
from ablens.plans.sequences import with_previous_time
from ablens.plans.skew import find_hot_keys

_QUINTILES = (20, 40, 60, 80)


def customer_totals(
    orders: DataFrame, by: Sequence[Column | str] = (), weekend: Sequence[str] = WEEKEND
) -> DataFrame:
    """Aggregate batch or streaming orders to one row per customer and ``by`` group.

    Includes the ``order_totals`` measures, the count of timestamped rows (``timed``), their ``first_at``
    and ``last_at``, and ``weekend_orders``. Spark prunes any measures the caller does not use.
    """
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *by)
        .agg(
            *order_totals(),
            count("ordered_at").alias("timed"),
            F.min("ordered_at").alias("first_at"),
            F.max("ordered_at").alias("last_at"),
            count_if(is_weekend(weekday("ordered_at"), weekend)).alias(
                "weekend_orders"
            ),
        )
    )


def aggregate_buyer_totals(
    orders: DataFrame,
    members: DataFrame,
    by: Sequence[Column | str] = (),
    weekend: Sequence[str] = WEEKEND,
) -> DataFrame:
    """Join ``customer_totals`` to each of the customer's arms. Members without orders are excluded."""
    return with_arms(customer_totals(orders, by, weekend), members)


def merge_buyer_totals(buyers: DataFrame) -> DataFrame:
    """Roll up segmented ``aggregate_buyer_totals`` output to one row per customer and arm."""
    return buyers.groupBy("customer_id", "arm").agg(
        *summed_totals(),
        F.sum("timed").alias("timed"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("weekend_orders").alias("weekend_orders"),
    )


def is_repeat() -> Column:
    """Return a predicate matching repeat buyers in ``aggregate_buyer_totals`` output."""
    return col("orders") > 1


def build_user_rollup(buyers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``customer_id, arm, orders, revenue, is_repeat`` (0 or 1) and ``extra_cols`` from buyer totals."""
    return buyers.select(
        "customer_id",
        "arm",
        "orders",
        revenue(),
        is_repeat().cast("int").alias("is_repeat"),
        *extra_cols,
    )


def compute_order_gaps(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the days since the previous order for every order placed by an experiment member.

    Each customer's rows are sorted across all arms by timestamp, order id and arm. Gaps are in calendar
    days, so 23:50 to 00:10 is one day. Most customers use a single window that reuses the join's
    shuffle; hot keys with too many orders for one task are processed in one-minute buckets.

    Returns ``order_id, customer_id, arm, ordered_at, previous_at, gap_days``.
    """
    orders = orders.select("order_id", "customer_id", "ordered_at").filter(
        isnotnull("customer_id")
    )
    tiebreakers = ["order_id", "arm"]
    previous_at = lag("ordered_at").over(
        Window.partitionBy("customer_id").orderBy("ordered_at", *tiebreakers)
    )
    hot_keys = find_hot_keys(orders, ["customer_id"])
    lagged_orders = with_arms(orders.filter(~hot_keys.matches()), members).withColumn(
        "previous_at", previous_at
    )
    if hot_keys:
        hot_members = members.select("customer_id", "arm").filter(hot_keys.matches())
        hot_orders = lookup_join(
            orders.filter(hot_keys.matches()),
            hot_members,
            ["customer_id"],
            keys_from=hot_keys,
        )
        lagged_orders = lagged_orders.unionByName(
            with_previous_time(hot_orders, "customer_id", "ordered_at", tiebreakers)
        )
    gap_days = datediff("ordered_at", "previous_at").alias("gap_days")
    return lagged_orders.select(
        "order_id", "customer_id", "arm", "ordered_at", "previous_at", gap_days
    )


def compute_rfm_segments(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, using only timestamped orders.

    A score is 1 plus the number of exact quintile boundaries below the buyer's value, so ties get
    the same score, which ``ntile`` would not guarantee.
    """
    # Null out values in rows without a timestamp; a filter would make Spark parse every timestamp twice.
    masked_cols = {
        name: when(isnotnull("ordered_at"), col(name))
        for name in ("order_id", "amount")
    }
    buyers = aggregate_buyer_totals(orders.withColumns(masked_cols), members).filter(
        isnotnull("last_at")
    )
    buyers = buyers.select(
        "customer_id",
        "arm",
        unix_date(to_date("last_at")).cast("long").alias("recency"),
        col("orders").alias("frequency"),
        zeroifnull("cents").alias("spend"),
    )
    metrics = ["recency", "frequency", "spend"]
    counts = value_counts(
        buyers.unpivot([], metrics, "metric", "value"), "value", ["metric"]
    )
    boundaries = compute_exact_percentiles(counts, _QUINTILES, ["metric"]).select(
        struct(
            *[
                collect_list(when(col("metric") == name, col("value"))).alias(name)
                for name in metrics
            ]
        )
    )
    return buyers.withColumn("cuts", boundaries.scalar()).select(
        "customer_id",
        "arm",
        date_from_unix_date(col("recency").cast("int")).alias("last_date"),
        col("frequency").alias("orders"),
        from_cents("spend").alias("revenue"),
        *[
            expr(f"1 + size(filter(cuts.{name}, cut -> cut < {name})) AS {name}_score")
            for name in metrics
        ],
    )
