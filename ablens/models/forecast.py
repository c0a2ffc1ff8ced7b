"""Daily order forecasts for multiple time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from ablens.functions.times import date_literal
from ablens.operators.temporal import order_date, aggregate_by_time
from ablens.plans.joins import join_groups
from ablens.plans.scratch import materialize


def forecast_daily_orders(
    facts: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    series_cols: Sequence[str] = ("city", "arm"),
    decay: float = 0.7,
) -> DataFrame:
    """Forecast daily orders for ``horizon_days`` days from ``start_date``, using only earlier history.

    A series' weekly volume is an exponentially weighted mean, with each week weighted ``decay`` times as
    much as the next, so it tracks level shifts such as a campaign. Day-of-week seasonality is pooled
    across all series, since a small city has too few orders to estimate its own.

    Returns ``series_cols`` followed by ``order_date, actual, forecast``.
    """
    daily = aggregate_by_time(
        facts.filter(isnotnull("order_id")), [*series_cols, order_date()]
    )
    daily = materialize(
        daily.select(*series_cols, "order_date", col("orders").alias("actual"))
    )
    start = date_literal(start_date)
    days_ago = datediff(start, "order_date")
    history = daily.filter(days_ago > 0).withColumn(
        "weighted", col("actual") * decay ** floor((days_ago - 1) / 7)
    )

    totals = [
        expr(f"coalesce(sum(weighted) FILTER (WHERE weekday(order_date) = {day}), 0)")
        for day in range(7)
    ]
    history_days, *weekday_totals = history.select(
        zeroifnull(F.max(days_ago)), *totals
    ).first()
    factors = lit(
        _compute_weekday_factors(weekday_totals, history_days, start_date, decay)
    )
    forecasts = (
        history.groupBy(*series_cols)
        .agg(F.sum("weighted").alias("weighted"))
        .withColumn(
            "order_date", explode(sequence(start, date_add(start, horizon_days - 1)))
        )
        .withColumn("forecast", col("weighted") * factors[weekday("order_date")])
    )
    return join_groups(forecasts, daily, [*series_cols, "order_date"], "left").select(
        *series_cols, "order_date", zeroifnull("actual").alias("actual"), "forecast"
    )


def _compute_weekday_factors(
    weighted_orders: Sequence[float], history_days: int, start_date: date, decay: float
) -> list[float]:
    """Return each weekday's factor for converting a weighted historical order total into expected daily orders.

    If the history is too short to include a weekday, that weekday is treated as an average day.
    """
    weighted_days = [0.0] * 7
    for days_ago in range(1, history_days + 1):
        weighted_days[(start_date.weekday() - days_ago) % 7] += decay ** (
            (days_ago - 1) // 7
        )
    if not (total := sum(weighted_orders)):
        return [0.0] * 7
    return [
        orders / days / total if days else 1 / sum(weighted_days)
        for orders, days in zip(weighted_orders, weighted_days, strict=True)
    ]
