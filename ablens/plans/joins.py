"""Skew-resistant joins between two tables that both grow with data volume."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import NumericType

from ablens.functions.text import quoted
from ablens.plans.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from ablens.plans.skew import (
    HotKeys,
    find_hot_keys,
    find_fanout_keys,
    salt_column,
    get_salt_bucket_count,
)


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, [equal_null(key, alias) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint for the cheapest join strategy, based on the size of a table with few rows per key.

    Uses a broadcast join if the table fits the broadcast threshold, or a shuffle hash join, which avoids
    sorting the other side, if each shuffle partition fits. Larger tables fall back to a sort-merge join.
    """
    size_bytes = estimate_size_bytes(df)
    threshold = get_broadcast_threshold(df.sparkSession)
    if size_bytes <= threshold:
        return broadcast(df)
    return (
        df.hint("shuffle_hash")
        if size_bytes <= threshold * get_shuffle_partitions(df.sparkSession)
        else df
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left join to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise, hot keys in ``rows`` are salted and their
    lookup rows are replicated to every salt bucket. Hot keys come from ``keys_from`` if given: pass
    the stored source table when ``rows`` is a stream or expensive to compute.
    """
    _require_inner_or_left(how)
    join = join_groups if match_nulls else DataFrame.join
    if is_broadcastable(lookup):
        return join(rows, broadcast(lookup), list(keys), how)
    key_source = rows if keys_from is None else keys_from
    hot_keys = (
        key_source
        if isinstance(key_source, HotKeys)
        else find_hot_keys(key_source, keys)
    )
    if not hot_keys:
        return join(rows, with_join_hint(lookup), list(keys), how)
    salted = _salt_hot_keys(rows, hot_keys.matches())
    replicated = _replicate_hot_keys(
        lookup.withColumn("_lane", lit(0)), hot_keys.matches()
    )
    return join(salted, with_join_hint(replicated), [*keys, "_lane"], how).drop("_lane")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where either side may have any number of rows per key.

    A hot key is salted on the skewed side and replicated to every salt bucket on the other side.
    Keys that are hot only because of join fan-out are salted on the right.
    ``keys_from`` replaces ``left`` for hot key detection, as in ``lookup_join``.
    """
    _require_inner_or_left(how)
    right = right.dropna(subset=list(keys))
    key_source = left if keys_from is None else keys_from
    right_hot_keys = find_hot_keys(right, keys) | find_fanout_keys(
        key_source, right, keys
    )
    if not right_hot_keys:
        return lookup_join(left, right, keys, how, keys_from=keys_from)
    salt_on_left = find_hot_keys(key_source, keys).matches()
    salt_on_right = right_hot_keys.matches() & ~salt_on_left
    joined = _replicate_hot_keys(
        _salt_hot_keys(left, salt_on_left), salt_on_right
    ).join(
        _replicate_hot_keys(
            _salt_hot_keys(right, salt_on_right), salt_on_left
        ).withColumn("_matched", lit(True)),
        [*keys, "_lane"],
        how,
    )
    # A replicated left row always matches in at least one salt bucket, so drop its unmatched replicas.
    return joined.filter(col("_matched") | ~salt_on_right).drop("_lane", "_matched")


def _salt_hot_keys(rows: DataFrame, is_hot: Column) -> DataFrame:
    # One numeric column is cheap to read and balances the buckets; hashing all columns would defeat column pruning.
    salt_inputs = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, NumericType)
    ][:1]
    return rows.withColumn(
        "_lane",
        when(
            is_hot, salt_column(get_salt_bucket_count(rows.sparkSession), *salt_inputs)
        ).otherwise(0),
    )


def _replicate_hot_keys(rows: DataFrame, is_hot: Column) -> DataFrame:
    max_salt = when(is_hot, get_salt_bucket_count(rows.sparkSession) - 1).otherwise(
        col("_lane")
    )
    return rows.withColumn("_lane", explode(sequence("_lane", max_salt)))


def _require_inner_or_left(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(
            f"Copying rows to lanes is sound for inner and left joins only, not for {how!r}"
        )
