"""Clean the study's orders in stages and report how each stage affects the comparison between arms."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ablens.functions.measures import from_cents, order_totals, summed_totals
from ablens.functions.times import parse_utc
from ablens.jobs.publication import Publication
from ablens.operators.buyers import is_repeat
from ablens.operators.cohorts import attach_arm, filter_single_arm_members, with_arms
from ablens.operators.orders import get_latest_versions, standardize_orders
from ablens.plans.joins import lookup_join
from ablens.plans.pruning import KeyBloomFilter, LabelLookup
from ablens.plans.ranks import exact_percentile
from ablens.plans.scratch import store
from ablens.session import defaults

STAGES = ("raw", "current", "valid", "eligible", "trimmed")
NOT_DROPPED = "none"

# With one open writer per cleaning stage, the partitioned write does not need to sort and spill.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": str(len(STAGES) + 1)}


def clean_study(
    records: DataFrame,
    members: DataFrame,
    output: Publication,
    max_share_pct: int = 5,
    trim_percent: int = 95,
) -> DataFrame:
    """Clean the order records and return ``stage, arm, members, users, repeat_users, orders, revenue, ...``.

    ``current`` keeps the latest record per order id. ``valid`` requires a parseable timestamp and a
    non-negative amount. ``eligible`` keeps customers who are in exactly one arm and account for at most
    ``max_share_pct`` percent of valid orders. ``trimmed`` drops amounts above the exact ``trim_percent``
    percentile of the remaining orders.

    Every record is written once to the ``orders`` table, partitioned by its ``removed_by`` stage. Clean
    orders are in the ``none`` partition, with their ``arm``. The summary is written to ``stages``.
    ``records`` is scanned several times rather than copied, so it should be a materialized table.
    """
    flagged = _mark_current(records)
    is_valid = col("_is_current") & _is_valid()
    customers = _eligible_arms(flagged, is_valid, members, max_share_pct)

    def classify_records() -> DataFrame:
        arm_lookup = LabelLookup(customers, "customer_id", "arm", keys_from=records)
        valid = flagged.filter(is_valid).select("customer_id", "order_total_amount")
        percentile = exact_percentile(
            attach_arm(valid, arm_lookup), "order_total_amount", trim_percent
        )
        # Collect as a literal, since a subquery would be replanned in every branch of the union below.
        max_amount = lit(
            output.spark.range(1, numPartitions=1).select(percentile).first()[0]
        )
        removed_by = (
            when(~col("_is_current"), "current")
            .when(~_is_valid(), "valid")
            .when(isnull("arm"), "eligible")
            .when(col("order_total_amount") > max_amount, "trimmed")
        )
        return arm_lookup.attach(flagged).select(
            *records.columns,
            "arm",
            removed_by.otherwise(NOT_DROPPED).alias("removed_by")
        )

    with defaults(output.spark, _UNSORTED_WRITE):
        orders = output.table("orders", classify_records, partition_by="removed_by")
    return output.table(
        "stages",
        partial(
            _summarize_stages, orders, members, customers.filter("arm IS NOT NULL")
        ),
    )


def _mark_current(records: DataFrame) -> DataFrame:
    """Add ``_is_current`` to every record. Only potential duplicates are materialized and compared.

    An order whose id hash occurs once has no duplicates. All records of an order get the same Bloom
    filter result, and ``get_latest_versions`` handles any false positives.
    """
    has_id = isnotnull("order_id")
    id_hash = xxhash64("order_id")
    duplicate_hashes = (
        records.filter(has_id)
        .groupBy(id_hash.alias("id_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    maybe_duplicate = has_id & KeyBloomFilter(
        store(duplicate_hashes, "repeated"), stored=True
    ).may_hold(id_hash)
    candidates = store(
        records.filter(maybe_duplicate).withColumn(
            "_row_no", monotonically_increasing_id()
        ),
        "numbered",
    )
    current = store(
        get_latest_versions(candidates, keep=["_row_no"]).selectExpr(
            "_row_no", "true AS _is_current"
        ),
        "current",
    )
    flagged = (
        lookup_join(candidates, current, ["_row_no"], "left")
        .fillna({"_is_current": False})
        .drop("_row_no")
    )
    return (
        records.filter(~maybe_duplicate)
        .withColumn("_is_current", has_id)
        .unionByName(store(flagged, "compared"))
    )


def _eligible_arms(
    records: DataFrame, is_valid: Column, members: DataFrame, max_share_pct: int
) -> DataFrame:
    """Return one ``customer_id, arm`` row per customer with a record or a single arm. ``arm`` is null if ineligible."""
    valid_counts = records.groupBy("customer_id").agg(count_if(is_valid).alias("valid"))
    assigned = filter_single_arm_members(members).filter(isnotnull("customer_id"))
    customers = store(assigned.join(valid_counts, "customer_id", "full"), "customers")
    total_valid = customers.select(zeroifnull(F.sum("valid"))).first()[0]
    arm = when(
        isnull("valid") | (100 * col("valid") <= max_share_pct * total_valid),
        col("arm"),
    )
    return customers.select("customer_id", arm.alias("arm"))


def _is_valid() -> Column:
    return parse_utc("order_created_at").isNotNull() & coalesce(
        col("order_total_amount") >= 0, lit(False)
    )


def _summarize_stages(
    orders: DataFrame, members: DataFrame, eligible: DataFrame
) -> DataFrame:
    stage_names = lit([*STAGES, NOT_DROPPED])
    stages_passed = F.slice(
        stage_names, 1, array_position(stage_names, col("removed_by")).cast("int") - 1
    )
    totals = (
        standardize_orders(orders)
        .groupBy("customer_id", "removed_by")
        .agg(*order_totals())
    )
    buyers = (
        with_arms(totals, members)
        .withColumn("stage", explode(stages_passed))
        .groupBy("customer_id", "arm", "stage")
        .agg(*summed_totals())
    )
    eligible_index = STAGES.index("eligible")
    return (
        buyers.unionByName(
            _member_counts(members, STAGES[:eligible_index]), allowMissingColumns=True
        )
        .unionByName(
            _member_counts(eligible, STAGES[eligible_index:]), allowMissingColumns=True
        )
        .groupBy("stage", "arm")
        .agg(
            F.sum(zeroifnull("members")).alias("members"),
            count("orders").alias("users"),
            count_if(is_repeat()).alias("repeat_users"),
            F.sum(zeroifnull("orders")).alias("orders"),
            from_cents(F.sum(zeroifnull("cents"))).alias("revenue"),
        )
        .withColumn("revenue_per_member", try_divide("revenue", "members"))
    )


def _member_counts(members: DataFrame, stages: Sequence[str]) -> DataFrame:
    sizes = members.groupBy("arm").agg(count("customer_id").alias("members"))
    return _expand_stages(sizes).withColumn(
        "members", when(col("stage").isin(*stages), col("members"))
    )


def _expand_stages(arms: DataFrame) -> DataFrame:
    """Explode each arm into one row per stage, so that arms with no remaining data are still reported."""
    return arms.withColumn("stage", explode(lit(list(STAGES))))
