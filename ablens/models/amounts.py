"""Order amount prediction, for imputing missing amounts and detecting outliers."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    weekday,
    when,
    zeroifnull,
)

from ablens.functions.hashing import is_held_out
from ablens.functions.times import is_weekend
from ablens.operators.registers import build_restaurant_profiles
from ablens.plans.joins import lookup_join
from ablens.plans.scratch import materialize_with_size_stats, store

_SEGMENT = ("price_range", "cuisine")

# Shrinkage priors: the sample size at which a group's mean gets 50% weight (restaurants for segments, else orders).
_SEGMENT_PRIOR = 3
_MERCHANT_PRIOR = 20
_CUSTOMER_PRIOR = 5


def predict_amounts(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return ``order_id, amount, held_out, predicted`` for every record with an order id.

    The log amount is modelled as a weekday or weekend baseline, plus effects for the restaurant's
    price range, its cuisine, the restaurant itself and the customer. Each effect is the mean residual
    after the preceding effects, shrunk towards 0 for groups with few orders, so an unseen restaurant
    or customer has no effect. Only positive amounts outside the holdout set are used for training.
    """
    amount = col("amount")
    is_training = ~col("held_out") & (amount > 0) & (amount < float("inf"))
    orders_with_id = orders.filter(isnotnull("order_id"))
    df = orders_with_id.withColumn("held_out", is_held_out("order_id")).select(
        "order_id",
        "customer_id",
        "merchant_id",
        "amount",
        "held_out",
        when(is_training, log(amount)).alias("log_amount"),
        coalesce(is_weekend(weekday("ordered_at")), lit(False)).alias("weekend"),
    )
    merchants = store(_merchant_totals(df, restaurants), "merchants")
    weekday_base, weekend_base = _fit_baselines(merchants)
    df = df.withColumn(
        "expected", when(col("weekend"), weekend_base).otherwise(weekday_base)
    )

    baseline_total = col("n") * weekday_base + col("weekend_n") * (
        weekend_base - weekday_base
    )
    merchants = merchants.withColumn("total", col("total") - baseline_total)
    df = _add_effects(
        df,
        materialize_with_size_stats(_merchant_effects(merchants), "merchant-effects"),
        "merchant_id",
        orders_with_id,
    )

    customers = df.groupBy("customer_id").agg(
        *_count_and_sum(col("log_amount") - col("expected"))
    )
    customers = customers.select(
        "customer_id", _shrunk_mean(_CUSTOMER_PRIOR).alias("effect")
    )
    df = _add_effects(df, customers, "customer_id", orders_with_id)
    return df.select(
        "order_id", "amount", "held_out", exp("expected").alias("predicted")
    )


def _count_and_sum(value: Column, prefix: str = "") -> list[Column]:
    return [
        count(value).alias(f"{prefix}n"),
        zeroifnull(F.sum(value)).alias(f"{prefix}total"),
    ]


def _merchant_totals(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the segment and overall and weekend log amount totals per restaurant, including those without orders."""
    log_amount = col("log_amount")
    totals = df.groupBy("merchant_id").agg(
        *_count_and_sum(log_amount),
        *_count_and_sum(when(col("weekend"), log_amount), "weekend_"),
    )
    return totals.join(
        build_restaurant_profiles(restaurants, *_SEGMENT), "merchant_id", "full"
    ).fillna(0, totals.columns[1:])


def _fit_baselines(merchants: DataFrame) -> Row:
    """Return the weekday and weekend mean log amounts, falling back to the overall mean where there are no orders."""
    overall_mean = "try_divide(sum(total), sum(n))"
    return merchants.selectExpr(
        f"coalesce(try_divide(sum(total - weekend_total), sum(n - weekend_n)), {overall_mean}, 0)",
        f"coalesce(try_divide(sum(weekend_total), sum(weekend_n)), {overall_mean}, 0)",
    ).first()


def _shrunk_mean(prior: float, around: Column | float = 0.0) -> Column:
    return (col("total") - col("n") * around) / (col("n") + prior)


def _merchant_effects(merchants: DataFrame) -> DataFrame:
    """Return ``merchant_id, effect``: the segment effect plus the restaurant's shrunk deviation from it."""
    # Each restaurant's weight in its segment is at most 1, regardless of order volume.
    segments = merchants.groupBy(*_SEGMENT).agg(
        F.sum(col("n") / (col("n") + _MERCHANT_PRIOR)).alias("votes"),
        F.sum(_shrunk_mean(_MERCHANT_PRIOR)).alias("voted"),
        lit(0.0).alias("typical"),
    )
    for column in _SEGMENT:
        window = Window.partitionBy(column)
        residual = F.sum(col("voted") - col("votes") * col("typical")).over(window)
        effect = residual / (F.sum("votes").over(window) + _SEGMENT_PRIOR)
        segments = segments.withColumn("typical", col("typical") + effect)
    segment_effect = col("typical")
    return lookup_join(merchants, segments, _SEGMENT, match_nulls=True).select(
        "merchant_id",
        (segment_effect + _shrunk_mean(_MERCHANT_PRIOR, around=segment_effect)).alias(
            "effect"
        ),
    )


def _add_effects(
    df: DataFrame, effects: DataFrame, join_key: str, key_source: DataFrame
) -> DataFrame:
    joined = lookup_join(df, effects, [join_key], "left", keys_from=key_source)
    return joined.withColumn("expected", col("expected") + zeroifnull("effect")).drop(
        "effect"
    )
