"""Deterministic hash-based sampling by key, independent of row order, partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5


def seeded_hash(key: str, seed: Column | int) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, a uniform hash that any SQL engine can reproduce."""
    return md5(concat(lit(seed).cast("string"), lit(":"), col(key).cast("string")))


def is_held_out(key: str) -> Column:
    """Check whether a key is in the 25% holdout excluded from training (MD5 hex digest starts with 0 to 3)."""
    return md5(col(key).cast("string")) < "4"
