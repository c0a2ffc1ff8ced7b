"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from ablens.plans.sizes import is_broadcastable, get_parallelism

# Session config: keys with fewer rows than this are not worth salting, regardless of their share of the data.
HOT_KEY_ROWS_CONF = "spark.ablens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 100

# Minimum sampled rows to treat a key as heavily duplicated rather than sampling noise.
_DUPLICATE_KEY_SAMPLE_HITS = 4


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys, stored as hashes to support null and composite keys of any type."""

    columns: Sequence[str]
    hashes: Sequence[int] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(self.columns, sorted({*self.hashes, *other.hashes}))

    def matches(self) -> Column:
        """Return a non-null predicate that is true when a row's key is in the set."""
        return _key_hash(self.columns).isin(list(self.hashes))


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find keys that exceed a quarter of the average rows per task, estimated from a sample.

    Only the key columns are scanned, and small tables are skipped. The result affects partitioning only,
    not correctness. The threshold limits the result to fewer than four hot keys per task.
    """
    if is_broadcastable(df):
        return HotKeys(columns)
    min_rows, fraction = _get_sampling_params(df.sparkSession)
    return _collect_hot_keys(
        _sample_key_counts(df, columns, fraction), columns, min_rows * fraction
    )


def find_fanout_keys(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> HotKeys:
    """Find keys that are hot in the join output, even if they are not hot in either input.

    ``left`` is sampled only if ``right`` is too large to broadcast and has a heavily duplicated key.
    """
    if is_broadcastable(right):
        return HotKeys(columns)
    min_rows, fraction = _get_sampling_params(right.sparkSession)
    duplicate_keys = _sample_key_counts(right, columns, fraction).filter(
        col("count") >= _DUPLICATE_KEY_SAMPLE_HITS
    )
    if duplicate_keys.isEmpty():
        return HotKeys(columns)
    joined_counts = _sample_key_counts(left, columns, fraction).join(
        duplicate_keys.withColumnRenamed("count", "partners"), "key_hash"
    )
    pair_counts = joined_counts.select(
        "key_hash", (col("count").cast("double") * col("partners")).alias("count")
    )
    return _collect_hot_keys(pair_counts, columns, min_rows * fraction**2)


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key: several per task, since buckets hash to tasks unevenly."""
    return 8 * get_parallelism(spark)


def salt_column(num_buckets: int, *columns: Column | str) -> Column:
    """Return a salt from 0 to ``num_buckets - 1``, hashed from the input partition ID and ``columns``.

    The partition ID spreads even exact duplicates across buckets. Unlike a random number or a row
    counter, it is deterministic across task retries.
    """
    return pmod(F.hash(spark_partition_id(), *columns), lit(num_buckets))


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the minimum row count of a hot key and the sampling fraction needed to detect one."""
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    return min_rows, min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows)


def _sample_key_counts(
    df: DataFrame, columns: Sequence[str], fraction: float
) -> DataFrame:
    sample = df.select(*columns).sample(fraction=fraction, seed=0)
    return sample.groupBy(_key_hash(columns).alias("key_hash")).count()


def _collect_hot_keys(
    counts: DataFrame, columns: Sequence[str], min_count: float
) -> HotKeys:
    count = col("count")
    avg_rows_per_task = counts.select(F.sum(count)).scalar() / get_parallelism(
        counts.sparkSession
    )
    hot_key_counts = counts.filter(
        (count >= min_count) & (count > avg_rows_per_task / 4)
    )
    return HotKeys(columns, sorted(row.key_hash for row in hot_key_counts.collect()))


def _key_hash(columns: Sequence[str]) -> Column:
    # Cast to string so equal int and long keys get the same hash, consistent with join equality.
    return xxhash64(*[col(name).cast("string") for name in columns])
