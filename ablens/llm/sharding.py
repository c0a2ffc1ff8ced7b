"""Size-balanced sharding using sampled range partitioning.

Records are ordered by group hash, then by id hash. Range boundaries are quantiles of a size-weighted
sample of these keys. Each iteration computes exact range sizes, then resamples and splits any
oversized ranges. Iterations read only the narrow key table; the full records are shuffled once.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from ablens.llm.frames import deterministic_uniform, materialize, unique_column_name
from ablens.sources.folders import write_table

_MIN_SPLITS = 32
_SAMPLES_PER_SPLIT = 8

Key = tuple[int, int]


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    id_col: str = "doc_id",
    *,
    tolerance: float = 0.01,
    task_bytes: int = 1 << 30,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, a contiguous zero-based row index within the shard.

    Each shard's total ``size`` deviates from the mean by at most the largest record's size or
    ``tolerance`` times the mean, whichever is larger. Records with the same ``group`` are adjacent
    and share a shard unless that would violate this bound. Regardless of shard size, no task sorts more
    than twice ``task_bytes``, and only a few dozen keys per task are collected to the driver.

    A null size counts as 0; null groups and ids are treated as regular values. Rows with the same group
    and id count as one record, but each gets its own slot. Small inputs may leave some shards empty.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    group_hash, id_hash = (
        shiftrightunsigned(xxhash64(column), 1) for column in (group, col(id_col))
    )
    keys = df.groupBy(group_hash.alias("major"), id_hash.alias("minor")).agg(
        F.sum(greatest(size.cast("long"), lit(0))).alias("bytes"),
        count("*").alias("rows"),
    )
    partitions = _pack_ranges(
        _balanced_ranges(
            materialize(keys, "shard-keys"), shards, tolerance, task_bytes
        ),
        shards,
        task_bytes,
    )

    partition_col, shard_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "part_shard", "first_slot")
    )
    partition_lookup = pa.table(
        {
            partition_col: partitions.index.astype("int32"),
            shard_col: partitions["shard"],
            offset_col: partitions["first_slot"],
        }
    )
    partitioned_df = (
        df.withColumn(
            partition_col, _range_index(list(partitions["start"]), group_hash, id_hash)
        )
        .join(
            broadcast(df.sparkSession.createDataFrame(partition_lookup)), partition_col
        )
        .repartitionById(max(len(partitions), 1), partition_col)
    )
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy(shard_col, partition_col).orderBy(group_hash, id_hash)
        )
        - 1
    )
    return partitioned_df.withColumns({"shard": col(shard_col), "slot": slot}).drop(
        partition_col, shard_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to new ``<path>/shard=<n>`` directories and return the written data."""
    return write_table(sharded_df, path, partition_by="shard")


def _balanced_ranges(
    keys: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> pd.DataFrame:
    """Iteratively split the full key range until no range is oversized."""
    split_points = [(0, 0)]
    while True:
        bucketed_df = keys.withColumn(
            "range", _range_index(split_points, col("major"), col("minor"))
        )
        ranges = _measure(bucketed_df)
        ranges["start"] = [split_points[range_id] for range_id in ranges.index]
        shard_bytes = max(ranges["bytes"].sum(), 1) / shards
        oversized = ranges[_is_oversized(ranges, shard_bytes, tolerance, task_bytes)]
        if oversized.empty:
            return ranges
        num_splits = np.maximum(
            np.ceil(2 * oversized["bytes"] / min(shard_bytes / 4, task_bytes)),
            _MIN_SPLITS,
        )
        split_points = sorted(
            {
                *split_points,
                *_sample_split_points(
                    bucketed_df, oversized.assign(cuts=num_splits), len(split_points)
                ),
            }
        )


def _measure(bucketed_df: DataFrame) -> pd.DataFrame:
    stats_df = bucketed_df.groupBy("range").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("bytes").alias("largest"),
        count("*").alias("records"),
        (F.min("major") == F.max("major")).alias("is_one_group"),
        F.max("major").alias("last_major"),
        F.max("minor").alias("last_minor"),
    )
    return stats_df.toArrow().to_pandas().set_index("range").sort_index()


def _is_oversized(
    ranges: pd.DataFrame, shard_bytes: float, tolerance: float, task_bytes: int
) -> pd.Series:
    """Flag splittable ranges that exceed the task size, or span a shard boundary and exceed the allowed skew."""
    end_offsets = ranges["bytes"].cumsum()
    spans_boundary = (
        np.floor((end_offsets - ranges["bytes"]) / shard_bytes) + 1
        < end_offsets / shard_bytes
    )
    max_skew_bytes = np.maximum(
        tolerance * shard_bytes,
        np.where(ranges["is_one_group"], ranges["largest"].max(), 0),
    )
    return (ranges["records"] > 1) & (
        (ranges["bytes"] > task_bytes)
        | spans_boundary & (ranges["bytes"] > max_skew_bytes)
    )


def _sample_split_points(
    bucketed_df: DataFrame, oversized: pd.DataFrame, seed: int
) -> list[Key]:
    """Sample quantile split points for each oversized range, splitting between groups unless it has only one."""
    steps = oversized["bytes"] / (oversized["cuts"] * _SAMPLES_PER_SPLIT)
    steps = bucketed_df.sparkSession.createDataFrame(
        pa.table({"range": steps.index, "step": steps})
    )
    sample = (
        bucketed_df.join(broadcast(steps), "range")
        .where(
            deterministic_uniform("major", "minor", lit(seed)) * col("step")
            < col("bytes")
        )
        .select("range", "major", "minor", greatest("bytes", "step").alias("weight"))
        .toArrow()
        .to_pandas()
        .sort_values(["major", "minor"])
        .join(oversized[["cuts", "is_one_group"]], on="range")
    )
    weights = sample.groupby("range")["weight"]
    sample["quantile"] = np.floor(
        sample["cuts"] * weights.cumsum() / weights.transform("sum")
    )
    split_points = sample.drop_duplicates(["range", "quantile"])
    # Also split at each range's last key to guarantee progress regardless of the sample.
    return [
        *zip(
            split_points["major"],
            split_points["minor"] * split_points["is_one_group"],
            strict=True,
        ),
        *zip(
            oversized["last_major"],
            oversized["last_minor"] * oversized["is_one_group"],
            strict=True,
        ),
    ]


def _pack_ranges(ranges: pd.DataFrame, shards: int, task_bytes: int) -> pd.DataFrame:
    """Assign ranges to shards by midpoint and return ``start, shard, first_slot`` for each task partition."""
    start_offsets = ranges["bytes"].cumsum() - ranges["bytes"]
    relative_midpoints = (start_offsets + ranges["bytes"] / 2) / max(
        ranges["bytes"].sum(), 1
    )
    ranges = ranges.assign(
        shard=np.minimum(relative_midpoints * shards, shards - 1).astype("int32"),
        task=start_offsets // task_bytes,
    )
    ranges["first_slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    return ranges.drop_duplicates(["shard", "task"]).reset_index()


def _range_index(start_keys: list[Key], group_hash: Column, id_hash: Column) -> Column:
    """Return the index of the last entry in sorted ``start_keys`` that is less than or equal to the row's key."""
    boundaries = _to_sortable_bytes(
        np.array(start_keys[1:], dtype=np.int64).reshape(-1, 2)
    )

    @arrow_udf("int")
    def find_range_index(group_hashes: pa.Array, id_hashes: pa.Array) -> pa.Array:
        keys = _to_sortable_bytes(
            np.column_stack([group_hashes.to_numpy(), id_hashes.to_numpy()])
        )
        return pa.array(np.searchsorted(boundaries, keys, side="right"), pa.int32())

    return coalesce(find_range_index(group_hash, id_hash), lit(0))


def _to_sortable_bytes(keys: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative integers as byte strings that preserve sort order."""
    return np.ascontiguousarray(keys, dtype=">i8").view("S16").ravel()
