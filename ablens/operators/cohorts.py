"""Experiment membership: arm sizes, balanced sampling, and joining orders to arms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from ablens.functions.hashing import seeded_hash
from ablens.functions.measures import percentage
from ablens.functions.text import quoted
from ablens.plans.joins import with_join_hint, lookup_join, many_to_many_join
from ablens.plans.pruning import LabelLookup
from ablens.plans.sizes import estimate_size_bytes

DEFAULT_SEED = 25

# The leading hex digits of the sampling hash split an arm into at most 65,536 even buckets of about this size.
_BUCKET_BYTES = 1 << 20
_MAX_BUCKET_DIGITS = 4


def select_assignments(
    assignments: DataFrame,
    customer_col: str = "customer_id",
    arm_col: str = "is_target",
) -> DataFrame:
    """Select assignments as ``customer_id, arm``, preserving duplicates and nulls."""
    return assignments.select(
        col(customer_col).alias("customer_id"), col(arm_col).alias("arm")
    )


def get_arm_members(assignments: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs from ``select_assignments``. A customer assigned to two arms stays in both."""
    return (
        assignments.select("customer_id", "arm")
        .filter("customer_id IS NOT NULL AND arm IS NOT NULL")
        .distinct()
    )


def filter_single_arm_members(members: DataFrame) -> DataFrame:
    """Keep only members assigned to exactly one arm."""
    arm_counts = members.groupBy("customer_id").agg(
        F.min("arm").alias("arm"), count("*").alias("arms")
    )
    return arm_counts.filter("arms = 1").drop("arms")


def arm_sizes(assignments: DataFrame) -> DataFrame:
    """Count distinct customers per arm, treating null as a separate arm.

    Returns ``arm, users, smallest_arm_users``. The last column is the target size for balancing, so it
    ignores the null arm and arms without customers.
    """
    sizes = assignments.groupBy("arm").agg(count_distinct("customer_id").alias("users"))
    eligible_size = when(isnotnull("arm") & (col("users") > 0), col("users"))
    return sizes.withColumn(
        "smallest_arm_users", sizes.select(F.min(eligible_size)).scalar()
    )


def compute_min_arm_size(assignments: DataFrame) -> DataFrame:
    """Return a single row with ``users``, the size of every arm after ``balance_arms``."""
    return arm_sizes(assignments).agg(F.min("smallest_arm_users").alias("users"))


def balance_arms(
    members: DataFrame, seed: int = DEFAULT_SEED, strata: Sequence[str] = ()
) -> DataFrame:
    """Downsample every arm to exactly the size of the smallest, keeping members with the lowest seeded hashes.

    With ``strata``, arms are balanced within each stratum (including null), and strata missing from any
    arm are dropped. Members are ranked within hash-prefix buckets, and cumulative bucket counts give
    each bucket's remaining quota, which avoids sorting a whole arm in one task.
    """
    target_bucket_count = max(estimate_size_bytes(members) // _BUCKET_BYTES, 2)
    prefix_length = min(
        math.ceil(math.log(target_bucket_count, 16)), _MAX_BUCKET_DIGITS
    )
    hashed = members.withColumn("_ticket", seeded_hash("customer_id", seed)).withColumn(
        "_cell",
        struct(*strata, "arm", substring("_ticket", 1, prefix_length).alias("_bucket")),
    )
    arm_window = Window.partitionBy(*strata, "arm")
    buckets = (
        hashed.groupBy("_cell")
        .agg(count("*").alias("_size"))
        .select("*", "_cell.*")
        .withColumns(
            {
                "_before": F.sum("_size").over(arm_window.orderBy("_bucket"))
                - col("_size"),
                "_arm_size": F.sum("_size").over(arm_window),
            }
        )
    )
    quotas = buckets.select(
        "_cell", (_stratum_quota(members, strata) - col("_before")).alias("_places")
    ).filter("_places > 0")
    rank = row_number().over(
        Window.partitionBy("_cell").orderBy("_ticket", "customer_id")
    )
    return (
        hashed.withColumn("_rank", rank)
        .join(quotas, "_cell")
        .filter("_rank <= _places")
        .select(members.columns)
    )


def _stratum_quota(members: DataFrame, strata: Sequence[str]) -> Column:
    """Return the per-arm sample size for a bucket row's stratum, or null if the stratum is missing an arm."""
    sizes = members.groupBy("arm").count()
    if not strata:
        return sizes.select(F.min("count")).scalar()
    stratum_window = Window.partitionBy(*strata)
    has_every_arm = (
        count_if(col("_before") == 0).over(stratum_window)
        == sizes.select(count("count")).scalar()
    )
    return when(has_every_arm, F.min("_arm_size").over(stratum_window))


def attach_arm(
    orders: DataFrame, members: DataFrame | LabelLookup, *, repeats: bool = False
) -> DataFrame:
    """Build the fact table: one row per order and matching ``members`` row, with ``arm`` as the last column.

    Orders with a null or unassigned customer are dropped. Set ``repeats`` when passing raw assignments,
    which may contain any number of rows per customer. If no customer is in multiple arms, ``members``
    may be a ``LabelLookup`` covering all customers with orders, with a null arm for unassigned ones.
    """
    if isinstance(members, LabelLookup):
        return members.attach(orders).dropna(subset=["customer_id", "arm"])
    join_fn = many_to_many_join if repeats else lookup_join
    facts = join_fn(
        orders.filter(isnotnull("customer_id")),
        members.select("customer_id", "arm"),
        ["customer_id"],
    )
    return facts.select(*map(quoted, orders.columns), "arm")


def with_arms(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Join per-customer aggregates to their arms. Unlike ``attach_arm``, this assumes no hot keys."""
    return customers.join(
        with_join_hint(members.select("customer_id", "arm")), "customer_id"
    )


def active_users(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Count each arm's members with at least one order, as ``arm, assigned, users, users_pct``."""
    buyers = orders.select("customer_id").distinct().withColumn("ordered", lit(True))
    return (
        members.join(buyers, "customer_id", "left")
        .groupBy("arm")
        .agg(count("*").alias("assigned"), count("ordered").alias("users"))
        .withColumn("users_pct", percentage("users", "assigned"))
    )
