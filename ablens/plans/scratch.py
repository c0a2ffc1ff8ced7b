"""Intermediate results persisted to shared storage to survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ablens.plans.sizes import is_broadcastable

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_root().name)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the job's ``name`` subdirectory of ``output``, or a scratch directory if no output is given."""
    return f"{output}/{name}" if output else new_scratch_dir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint so it can be reused without recomputation."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate size statistics."""
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_size_stats(df: DataFrame, prefix: str) -> DataFrame:
    """Store a DataFrame to correct a likely size overestimate for join planning, unless already broadcastable."""
    return df if is_broadcastable(df) else store(df, prefix)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="ablens-", ignore_cleanup_errors=True)
