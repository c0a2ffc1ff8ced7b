"""Skew-resistant timestamp lag for keys with too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, struct, when

from ablens.functions.times import time_slot
from ablens.plans.skew import salt_column, get_salt_bucket_count


def with_previous_time(
    df: DataFrame, key: str, time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``previous_at`` as ``lag(time_col)`` per key, ordered by time (nulls first) and tiebreakers.

    The lag is computed over three widening windows: one timestamp within a salt bucket, one minute,
    then the whole key. Only the first row of each window stays unresolved and moves on to the next pass,
    while resolved rows remain spread across salt buckets. The widest window therefore sees one row per minute.
    """
    timestamp = col(time_col)
    is_unresolved = col("_open")
    df = df.withColumns(
        {
            "previous_at": lit(None).cast(df.schema[time_col].dataType),
            "_open": timestamp.isNotNull(),
            "_span_end": timestamp,
            "_lane": salt_column(get_salt_bucket_count(df.sparkSession), timestamp),
        }
    )
    for time_bucket in (
        struct(timestamp, "_lane"),
        time_slot(timestamp, minutes=1),
        lit(0),
    ):
        window = Window.partitionBy(
            key, when(is_unresolved, time_bucket), when(~is_unresolved, col("_lane"))
        )
        ordered_window = window.orderBy(timestamp, *tiebreakers)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = df.withColumns(
            {
                "_before": lag("_span_end").over(ordered_window),
                "_span_end": F.max("_span_end").over(full_window),
            }
        ).withColumns(
            {
                "previous_at": when(is_unresolved, col("_before")).otherwise(
                    col("previous_at")
                ),
                "_open": is_unresolved & isnull("_before"),
            }
        )
    return df.drop("_open", "_span_end", "_lane", "_before")
