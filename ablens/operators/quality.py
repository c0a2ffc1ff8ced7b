"""Data quality checks for experiment assignments and orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ablens.functions.times import parse_utc
from ablens.plans.joins import lookup_join
from ablens.plans.pruning import KeyBloomFilter
from ablens.plans.scratch import store

_CHECKED_KEYS = ["order_id", "customer_id", "merchant_id"]


def audit_assignments(assignments: DataFrame, consumers: DataFrame) -> DataFrame:
    """Return ``customer_id, issue, assignment_rows``, with one row per customer and assignment issue.

    Issues are ``several_arms``, ``repeated``, ``no_arm`` and ``not_registered``. Rows with a null
    customer id are reported as a single ``no_customer`` row.
    """
    row_count = col("count")
    assignment_counts = (
        assignments.groupBy("customer_id", "arm")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(row_count).alias("assignment_rows"),
            count("arm").alias("arms"),
            F.sum(when(isnotnull("arm"), row_count).otherwise(0)).alias(
                "rows_with_arm"
            ),
        )
    )
    issues = _failed_check_names(
        several_arms=col("arms") > 1,
        repeated=col("rows_with_arm") > col("arms"),
        no_arm=col("assignment_rows") > col("rows_with_arm"),
        not_registered=isnull("registered"),
    )
    issues = when(isnull("customer_id"), lit(["no_customer"])).otherwise(issues)
    registered = (
        consumers.select("customer_id").distinct().withColumn("registered", lit(True))
    )
    return (
        assignment_counts.join(registered, "customer_id", "left")
        .select("customer_id", explode(issues).alias("issue"), "assignment_rows")
        .filter(isnotnull("issue"))
    )


class OrderValidator:
    """Validate order records, finding duplicate and unmatched keys in one pass over the key columns.

    All records with a duplicate order id fail, since the validator cannot tell which one is correct.
    """

    def __init__(self, records: DataFrame, members: DataFrame, restaurants: DataFrame):
        key_occurrences = (
            records.unpivot([], _CHECKED_KEYS, "kind", "key")
            .withColumn("is_listed", lit(False))
            .union(members.selectExpr("'customer_id'", "customer_id", "true"))
            .union(restaurants.selectExpr("'merchant_id'", "id", "true"))
        )
        is_invalid = expr(
            "IF(kind = 'order_id', count(*) > 1, NOT bool_or(is_listed)) AS offends"
        )
        keys = (
            key_occurrences.filter(isnotnull("key"))
            .groupBy("kind", "key")
            .agg(is_invalid)
        )
        self._offenders = store(keys.filter("offends").drop("offends"), "offenders")

    def is_suspect(self) -> Column:
        """Flag every invalid record without a join. The Bloom filter may produce a few false positives."""
        bloom_filter = KeyBloomFilter(self._offenders)
        return (
            _failure_reasons(
                {key: bloom_filter.may_hold(lit(key), key) for key in _CHECKED_KEYS}
            )
            != ""
        )

    def with_reasons(self, records: DataFrame) -> DataFrame:
        """Add ``reasons`` to any subset of the records: the failed checks, comma-separated, or empty if valid."""
        flagged_records = records
        for key in _CHECKED_KEYS:
            bad_keys = self._offenders.filter(col("kind") == key).selectExpr(
                f"key AS {key}", f"true AS _bad_{key}"
            )
            flagged_records = lookup_join(
                flagged_records, bad_keys, [key], "left", keys_from=records
            )
        reasons = _failure_reasons({key: col(f"_bad_{key}") for key in _CHECKED_KEYS})
        return flagged_records.select(*records.columns, reasons.alias("reasons"))


def _failure_reasons(key_violations: dict[str, Column]) -> Column:
    failed_checks = _failed_check_names(
        no_order_id=isnull("order_id"),
        repeated_order_id=key_violations["order_id"],
        no_customer=isnull("customer_id"),
        unassigned_customer=key_violations["customer_id"],
        unknown_merchant=isnull("merchant_id") | key_violations["merchant_id"],
        bad_time=parse_utc("order_created_at").isNull(),
        bad_amount=isnull("order_total_amount") | (col("order_total_amount") < 0),
    )
    return concat_ws(",", failed_checks)


def _failed_check_names(**checks: Column) -> Column:
    """Return an array with the name of each check whose failure condition is true, and null for the others."""
    return array(*[when(condition, name) for name, condition in checks.items()])
