"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    trim,
    xxhash64,
)

from ablens.llm.arrays import coalesce_batches, release_memory, iter_sorted_groups
from ablens.plans.joins import lookup_join
from ablens.plans.scratch import store
from ablens.plans.sizes import estimate_size_bytes, get_parallelism
from ablens.session import defaults

# Session config: lookups with up to this many rows are broadcast to avoid shuffling the documents.
BROADCAST_ROWS = "spark.ablens.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FILE_BYTES = 32 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store(df, label)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held off-heap, which costs over 100 MB per task at Spark's default size.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "6000000")


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition input that is too small to use all cores, for a step that costs far more than the scan."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * _MIN_SPLIT_BYTES
        else docs
    )


def attach(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup with few rows per key: broadcast it if its measured size is small, else salt hot keys."""
    lookup = materialize(lookup, "lookup")
    max_broadcast_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS))
    )
    if (
        estimate_size_bytes(lookup) <= MAX_BROADCAST_FILE_BYTES
        and lookup.count() <= max_broadcast_rows
    ):
        return df.join(broadcast(lookup), list(keys), how)
    return lookup_join(df, lookup, keys, how)


def anti_join(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``excluded``, a single-column DataFrame of distinct values."""
    key_col = unique_column_name(df, "key")
    flag_col = unique_column_name(df, "unwanted")
    flagged = attach(
        df.withColumn(key_col, key),
        excluded.toDF(key_col).withColumn(flag_col, lit(True)),
        [key_col],
    )
    return flagged.filter(isnull(flag_col)).drop(key_col, flag_col)


def apply_per_tile(
    left: DataFrame,
    right: DataFrame,
    id_col: str,
    num_blocks: tuple[Column, Column],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Hash-partition each side into its ``num_blocks`` blocks and apply ``func`` to every left-right block pair.

    Each pair (a tile) is passed to ``func`` as one table with an ``is_left`` flag. Each value of the integer
    ``group_cols`` gets its own blocks. Tiles are expensive relative to their size, so they are assigned to tasks
    round-robin. They are sent as one sorted stream, because most may be too small to justify a stream each.
    """

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            "*",
            lit(side == 0).alias("is_left"),
            pmod(F.hash(id_col), num_blocks[side].cast("int")).alias(f"block_{side}"),
            explode(sequence(lit(0), num_blocks[1 - side].cast("int") - 1)).alias(
                f"block_{1 - side}"
            ),
        )

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from coalesce_batches(map(func, iter_sorted_groups(batches, keys)))
        release_memory()

    keys = [*group_cols, "block_0", "block_1"]
    num_tasks = get_parallelism(left.sparkSession)
    tile_id = (
        F.hash(lit(0), *group_cols)
        + col("block_0") * num_blocks[1].cast("long")
        + col("block_1")
    )
    tiles = (
        assign_tiles(left, 0)
        .unionByName(assign_tiles(right, 1))
        .repartitionById(num_tasks, pmod(tile_id, lit(num_tasks)).cast("int"))
    )
    return tiles.sortWithinPartitions(*keys).mapInArrow(process_tiles, schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so that retries produce the same value."""
    return shiftrightunsigned(xxhash64(lit("draw"), *columns), 11) / float(1 << 53)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if there is none."""
    host = regexp_extract(
        lower(trim(url)), r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(host, lit(""))
