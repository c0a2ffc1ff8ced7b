"""Approximate distinct counts and heavy hitters using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
)

from ablens.functions.text import quoted
from ablens.operators.temporal import order_date, aggregate_by_time
from ablens.plans.sizes import get_parallelism
from ablens.plans.skew import salt_column

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB, and far less at low cardinality.
_HLL_PRECISION = 14


def build_daily_user_sketches(
    facts: DataFrame, by: Sequence[str] = ("district", "arm")
) -> DataFrame:
    """Return ``order_date, by, row_count, users_sketch``, with one bounded-size HLL sketch per day and group."""
    sketch = hll_sketch_agg("customer_id", _HLL_PRECISION).alias("users_sketch")
    totals = aggregate_by_time(
        facts, [order_date(), *by], count("*").alias("row_count"), sketch
    )
    return totals.select("order_date", *by, "row_count", "users_sketch")


def merge_user_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the given daily sketches and return ``by, row_count, approx_users``."""
    approx_users = hll_sketch_estimate(hll_union_agg("users_sketch"))
    return sketches.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"), approx_users.alias("approx_users")
    )


def estimate_users_by_period(
    sketches: DataFrame, by: Sequence[str] = ("district", "arm")
) -> DataFrame:
    """Run ``merge_user_sketches`` for each ``period``: every month as yyyy-MM, and ``all``."""
    periods = array(date_format("order_date", "yyyy-MM"), lit("all"))
    return merge_user_sketches(
        sketches.withColumn("period", explode(periods)), [*by, "period"]
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return ``column_name, key_value, approx_rows, total_rows`` for values in at least ``min_share`` of rows.

    The count error is at most ``tolerance`` times the total row count, and values within ``tolerance`` below
    ``min_share`` may also be returned. Frequent-items sketches are built in one pass and merged in two
    stages, which avoids shuffling by key.
    """
    # A sketch's relative error is at most 3.5 / max_tracked, which leaves half the tolerance on each side.
    max_tracked = math.ceil(7 / tolerance)
    threshold = min_share - tolerance / 2
    max_items = math.ceil(1 / threshold)
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k_accumulate(string({quoted(name)}), {max_tracked}) AS sketch"
            ),
        )
        for name in columns
    ]
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_items}) AS leaders"
    )
    return (
        df.withColumn(
            "_lane", salt_column(math.isqrt(get_parallelism(df.sparkSession)) + 1)
        )
        .groupBy("_lane")
        .agg(array(*sketches).alias("sketches"), count("*").alias("total_rows"))
        .select(inline("sketches"), "total_rows")
        .groupBy("column_name")
        .agg(top_items, F.sum("total_rows").alias("total_rows"))
        .select(
            "column_name",
            inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= col("total_rows") * threshold)
        )
    )
