"""Order metrics by weekday, hour and date, in the time zone in which ``ordered_at`` is given.

Rows with a null timestamp are grouped under a null key. Periods without rows are omitted. The weekday, hour
and daily reports also accept ``order_totals`` at a finer time grain, with ``ordered_at`` as the period start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    get,
    lit,
    to_date,
    try_divide,
    weekday,
)

from ablens.functions.measures import (
    avg_amount,
    from_cents,
    order_totals,
    revenue,
    aggregate_totals,
)
from ablens.functions.text import range_label
from ablens.functions.times import DAY_NAMES, WEEKEND, hour_band_start, is_weekend


def amount_by_weekday(facts: DataFrame) -> DataFrame:
    """Return ``weekday_no, weekday_name, avg_amount``, sorted from Monday (0) to Sunday (6)."""
    return (
        facts.groupBy(weekday("ordered_at").alias("weekday_no"))
        .agg(*aggregate_totals(facts))
        .select(
            "weekday_no",
            get(lit(list(DAY_NAMES)), "weekday_no").alias("weekday_name"),
            avg_amount(),
        )
        .orderBy(asc_nulls_last("weekday_no"))
    )


def amount_by_hour_band(facts: DataFrame, hours: int = 3) -> DataFrame:
    """Return ``band_start, band, avg_amount``, sorted by hour band (``0–3`` to ``21–24`` by default)."""
    return (
        facts.groupBy(hour_band_start("ordered_at", hours).alias("band_start"))
        .agg(*aggregate_totals(facts))
        .select(
            "band_start",
            range_label(col("band_start"), hours).alias("band"),
            avg_amount(),
        )
        .orderBy("band_start")
    )


def compute_weekly_pattern(
    facts: DataFrame, hours: int = 3, weekend_days: Sequence[str] = WEEKEND
) -> DataFrame:
    """Return ``arm, weekday_no, band_start, is_weekend, orders, avg_amount``, excluding null timestamps."""
    weekday_no = weekday("ordered_at").alias("weekday_no")
    band_start = hour_band_start("ordered_at", hours).alias("band_start")
    return aggregate_by_time(facts, ["arm", weekday_no, band_start]).select(
        "arm",
        "weekday_no",
        "band_start",
        is_weekend(col("weekday_no"), weekend_days).alias("is_weekend"),
        "orders",
        avg_amount(),
    )


def aggregate_by_time(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``order_totals`` and ``extra_aggs`` by time-derived keys, excluding the null-timestamp group.

    That group is dropped after aggregation because Spark would push a filter on ``ordered_at`` below the
    projection that parses it, and so parse every timestamp twice.
    """
    totals = df.groupBy(*keys).agg(
        *order_totals(), *extra_aggs, count("ordered_at").alias("_timed")
    )
    return totals.filter("_timed > 0").drop("_timed")


def order_date() -> Column:
    """Return the date part of ``ordered_at``."""
    return to_date("ordered_at").alias("order_date")


def daily_metrics() -> list[Column]:
    """Return the ``revenue, orders, revenue_per_order`` (not rounded) columns derived from ``order_totals``."""
    return [
        revenue(),
        col("orders"),
        try_divide(from_cents(), "orders").alias("revenue_per_order"),
    ]


def compute_daily_kpis(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``daily_metrics`` grouped by ``order_date`` and the ``by`` columns."""
    return (
        facts.groupBy(order_date(), *by)
        .agg(*aggregate_totals(facts))
        .select("order_date", *by, *daily_metrics())
    )


def daily_order_value(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``compute_daily_kpis`` as a time series, sorted by date and ``by``."""
    return compute_daily_kpis(facts, by).orderBy("order_date", *by)


def compute_daily_revenue(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``order_date, by, revenue`` as a time series."""
    return daily_order_value(facts, by).select("order_date", *by, "revenue")


def count_daily_orders(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``order_date, by, orders`` as a time series."""
    return daily_order_value(facts, by).select("order_date", *by, "orders")
