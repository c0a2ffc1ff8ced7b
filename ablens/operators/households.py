"""Link accounts by shared phone or device to detect possible coupon spillover between arms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from ablens.plans.components import EDGES_PER_TASK, connected_components
from ablens.plans.joins import lookup_join
from ablens.plans.scratch import materialize_with_size_stats

LINK_KEYS = ("phone_key", "device_key")


def build_account_edges(
    consumers: DataFrame, link_keys: Sequence[str] = LINK_KEYS
) -> DataFrame:
    """Build edges ``a, b`` from each account to the minimum customer id for each key it shares.

    A key shared by n accounts produces n - 1 edges rather than all pairs. Null and empty keys are
    ignored, and keys only match within the same column.
    """
    account_keys = (
        consumers.filter(isnotnull("customer_id"))
        .unpivot("customer_id", list(link_keys), "kind", "token")
        .filter(col("token") != "")
    )
    shared_keys = (
        account_keys.groupBy("kind", "token")
        .agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("greatest"))
        .filter("b != greatest")
    )
    edges = lookup_join(
        account_keys,
        materialize_with_size_stats(shared_keys.drop("greatest"), "shared-keys"),
        ["kind", "token"],
    )
    return edges.select(col("customer_id").alias("a"), "b").filter("a != b").distinct()


def find_account_groups(
    consumers: DataFrame, link_keys: Sequence[str] = LINK_KEYS
) -> DataFrame:
    """Map every registered ``customer_id`` to a ``group_id``, the minimum id in its connected component."""
    components = connected_components(
        build_account_edges(consumers, link_keys)
    ).withColumnRenamed("node", "customer_id")
    group_ids = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id")
    )
    customers = consumers.select("customer_id").dropna().distinct()
    customer_groups = customers.join(
        lookup_join(components, group_ids, ["component"]), "customer_id", "left"
    )
    return customer_groups.select(
        "customer_id", coalesce("group_id", "customer_id").alias("group_id")
    )


def find_linked_accounts(
    consumers: DataFrame,
    members: DataFrame,
    link_keys: Sequence[str] = LINK_KEYS,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``customer_id, group_id, group_size, group_arms`` for every registered customer.

    A group is a connected component of accounts linked by shared keys, identified by its minimum id.
    ``group_arms`` above 1 means the group spans multiple arms. Unlinked accounts form singleton groups
    and are excluded from the graph computation.
    """
    components = connected_components(
        build_account_edges(consumers, link_keys), edges_per_task
    )
    components = components.withColumnRenamed("node", "customer_id")
    sizes = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    arm_counts = (
        components.join(members, "customer_id")
        .groupBy("component")
        .agg(count_distinct("arm").alias("group_arms"))
    )
    customer_groups = lookup_join(
        components, sizes.join(arm_counts, "component", "left"), ["component"]
    )
    customer_arm_counts = members.groupBy("customer_id").agg(
        count("*").alias("own_arms")
    )
    return (
        consumers.select("customer_id")
        .dropna()
        .distinct()
        .join(customer_arm_counts, "customer_id", "left")
        .join(customer_groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("group_arms", "own_arms", lit(0)).alias("group_arms"),
        )
    )
