"""Bloom filters that avoid shuffling rows of a large table unnecessarily."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ablens.plans.joins import join_groups, lookup_join
from ablens.plans.scratch import store
from ablens.plans.sizes import is_broadcastable
from ablens.plans.skew import find_hot_keys

# Caps the filter at 16 MiB. Exceeding its capacity only raises the false positive rate.
_MAX_SLOTS = 1 << 21
_KEYS_PER_SLOT = 2
_BITS_PER_KEY = 4

# Every label is probed for every row, so fall back to a regular join above this many labels.
_MAX_PROBED_LABELS = 16
_LABELS_PER_SLOT = 4


class KeyBloomFilter:
    """A Bloom filter over ``keys``, held in a scalar subquery. Each key sets a few bits of one 64-bit slot.

    The filter is rebuilt by every query that uses it unless ``stored`` is true.
    """

    def __init__(self, keys: DataFrame, *, stored: bool = False):
        self._slots = min(keys.count() // _KEYS_PER_SLOT + 1, _MAX_SLOTS)
        slot, bitmask = self._place(xxhash64(*keys.columns))
        filter_df = (
            keys.select(slot.alias("slot"), bitmask.alias("bits"))
            .union(
                keys.sparkSession.range(self._slots, numPartitions=1).selectExpr(
                    "id", "0L"
                )
            )
            .groupBy("slot")
            .agg(bit_or("bits").alias("bits"))
            .select(
                sort_array(collect_list(struct("slot", "bits")))["bits"].alias("bits")
            )
        )
        self._bits = (store(filter_df, "key-filter") if stored else filter_df).scalar()

    def may_hold(self, *key: Column | str) -> Column:
        """Test null-safe membership, with rare false positives. Types must match the original key columns."""
        slot, bitmask = self._place(xxhash64(*key))
        return get(self._bits, slot.cast("int")).bitwiseAND(bitmask) == bitmask

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        return pmod(key_hash, lit(self._slots)), _bloom_bitmask(key_hash)


@dataclass(frozen=True)
class Prefilter:
    """A transform that filters on the ``passes`` predicate, or semi-joins to ``keys`` if there is no predicate."""

    keys: DataFrame
    passes: Column | None

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self.passes is None:
            return join_groups(rows, broadcast(self.keys), self.keys.columns, "semi")
        return rows.filter(self.passes)


def build_prefilter(keys: DataFrame, *, stored: bool = False) -> Prefilter:
    """Build a filter that keeps all rows matching ``keys`` on its columns, possibly with a few false positives."""
    return Prefilter(
        keys,
        (
            None
            if is_broadcastable(keys)
            else KeyBloomFilter(keys, stored=stored).may_hold(*keys.columns)
        ),
    )


class LabelLookup:
    """A lookup with one row per key and a low-cardinality label, for joining to tables too wide to shuffle.

    A Bloom filter over (key, label) pairs has no false negatives, so a row that matches exactly one label
    can be labeled without a shuffle. Only ambiguous rows need a join. The filter size is capped, so the
    fraction of ambiguous rows rises once there are many millions of keys.

    Pass the stored source table as ``keys_from`` to sample hot keys once instead of on every ``attach`` call.
    """

    def __init__(
        self, df: DataFrame, key: str, label: str, *, keys_from: DataFrame | None = None
    ):
        self._key = key
        self._label = label
        self._lookup = df.select(key, label)
        self._filter = self._hot = None
        label_counts = (
            []
            if is_broadcastable(self._lookup)
            else df.groupBy(label).count().take(_MAX_PROBED_LABELS + 1)
        )
        if not 0 < len(label_counts) <= _MAX_PROBED_LABELS:
            return
        num_slots = min(
            sum(count for _, count in label_counts) // _LABELS_PER_SLOT + 1, _MAX_SLOTS
        )
        self._slot = pmod(xxhash64(key), lit(num_slots))
        slot_bits = bit_or(_bloom_bitmask(xxhash64(key, label))).alias("_bits")
        self._filter = store(
            df.groupBy(self._slot.alias("_slot")).agg(slot_bits), "label-filter"
        )
        label_values = [
            lit(value).cast(df.schema[label].dataType) for value, _ in label_counts
        ]
        label_matches = [
            _bloom_bitmask(xxhash64(key, value)).bitwiseAND(bitwise_not("_bits")) == 0
            for value in label_values
        ]
        self._is_certain = sum(is_match.cast("int") for is_match in label_matches) == 1
        self._admitted_label = coalesce(*map(when, label_matches, label_values))
        self._lookup = store(self._doubtful(self._lookup), "doubtful-labels")
        if keys_from is not None and not is_broadcastable(self._lookup):
            self._hot = find_hot_keys(self._doubtful(keys_from), [key])

    def attach(self, rows: DataFrame) -> DataFrame:
        """Append the label column. Every input key, including null, must exist in the lookup with the same type.

        The input is scanned once, or twice if there are too many ambiguous keys to broadcast.
        """
        join = partial(
            lookup_join, keys=[self._key], keys_from=self._hot, match_nulls=True
        )
        if self._filter is None:
            return join(rows, self._lookup)
        if is_broadcastable(self._lookup):
            joined = join(
                self._probed(rows),
                self._lookup.withColumn("_in_doubt", lit(True)),
                how="left",
            )
            label = when(col("_in_doubt"), col(self._label)).otherwise(
                self._admitted_label
            )
            return joined.withColumn(self._label, label).drop(
                "_slot", "_bits", "_in_doubt"
            )
        unambiguous = (
            self._probed(rows)
            .filter(self._is_certain)
            .withColumn(self._label, self._admitted_label)
        )
        return unambiguous.drop("_slot", "_bits").union(
            join(self._doubtful(rows), self._lookup)
        )

    def _probed(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._filter), self._slot == col("_slot"))

    def _doubtful(self, rows: DataFrame) -> DataFrame:
        return self._probed(rows).filter(~self._is_certain).drop("_slot", "_bits")


def _bloom_bitmask(key_hash: Column) -> Column:
    bit_positions = [
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
