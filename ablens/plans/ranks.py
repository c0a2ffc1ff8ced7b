"""Exact quantiles and running totals, without sorting a whole group in one task.

Values are split into order-preserving buckets that are processed in parallel. Only one summary
row per bucket passes through a window over the whole group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    log1p,
    signum,
    spark_partition_id,
    zeroifnull,
)

from ablens.plans.joins import join_groups
from ablens.plans.scratch import store
from ablens.plans.sizes import get_parallelism

# Bucket width is 0.8% of the value, so all 64-bit values fit in fewer than 12,000 buckets,
# and the bucket around 1,000.00 holds under 800 distinct amounts regardless of row count.
_BUCKETS_PER_E_FOLD = 128


def value_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values per group, returning one ``by, value, weight`` row per distinct value."""
    values = df.select(
        *by, (col(value) if isinstance(value, str) else value).alias("value")
    )
    return (
        values.filter(isnotnull("value"))
        .groupBy(*by, "value")
        .agg(count("*").alias("weight"))
    )


def compute_exact_percentiles(
    counts: DataFrame, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, percent, value`` from ``value_counts`` output, for integer percentiles from 1 to 100.

    Uses the nearest-rank method without interpolation: the value at rank ``ceil(percent * n / 100)`` among
    a group's n values in ascending order. Only buckets that contain a target rank are sorted.
    """
    if not all(
        isinstance(percentile, int) and 1 <= percentile <= 100
        for percentile in percentiles
    ):
        raise ValueError(
            f"Percentiles must be whole numbers from 1 to 100, got {list(percentiles)}"
        )
    bucketed = counts.withColumn("_bucket", _magnitude_bucket(col("value")))
    group_window = Window.partitionBy(*by)
    target_ranks = (
        bucketed.groupBy(*by, "_bucket")
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("_bucket"))
                - col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
        .withColumn(
            "percent", explode(expr(f"array({', '.join(map(str, set(percentiles)))})"))
        )
        .withColumn("place", expr("(percent * total + 99) div 100 - before"))
        .filter("place BETWEEN 1 AND size")
        .select(*by, "_bucket", "percent", "place")
    )
    bucket_window = Window.partitionBy(*by, "percent").orderBy("value")
    return (
        join_groups(bucketed, target_ranks, [*by, "_bucket"])
        .withColumn("reached", F.sum("weight").over(bucket_window))
        .filter("reached >= place")
        .groupBy(*by, "percent")
        .agg(F.min("value").alias("value"))
    )


def exact_percentile(df: DataFrame, value: Column | str, percentile: int) -> Column:
    """Return an exact percentile over the whole table as a scalar subquery, or null if there are no values."""
    return (
        compute_exact_percentiles(value_counts(df, value), [percentile])
        .select("value")
        .scalar()
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a global 1-based row number using range partition offsets. ``order_by`` must have no ties."""
    partitioned = df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
    partitioned = store(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, row_number)
        .drop("_range", "_before")
    )


def with_running_sum(
    df: DataFrame, output_col: str, value: Column, order_by: Column
) -> DataFrame:
    """Add the running sum of ``value`` by ascending numeric ``order_by``, including tied rows."""
    return _with_running_aggregate(
        df,
        output_col,
        F.sum,
        lambda current, preceding: current + zeroifnull(preceding),
        value,
        order_by,
    )


def with_running_min(
    df: DataFrame, output_col: str, value: Column, order_by: Column
) -> DataFrame:
    """Add the running minimum of ``value`` by ascending numeric ``order_by``, including tied rows."""
    return _with_running_aggregate(df, output_col, F.min, least, value, order_by)


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    order_by: Column,
) -> DataFrame:
    bucketed = df.withColumn("_bucket", _magnitude_bucket(order_by))
    preceding_window = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        bucketed.groupBy("_bucket")
        .agg(aggregate(value).alias("_part"))
        .select(
            "_bucket", aggregate(col("_part")).over(preceding_window).alias("_earlier")
        )
    )
    bucket_running_agg = aggregate(value).over(
        Window.partitionBy("_bucket").orderBy(order_by)
    )
    return (
        bucketed.join(prefix_aggregates, "_bucket")
        .withColumn(output_col, combine(bucket_running_agg, col("_earlier")))
        .drop("_bucket", "_earlier")
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving bucket ID. The scale is logarithmic, so outliers add few buckets."""
    return zeroifnull(floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD))
