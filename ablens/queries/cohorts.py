"""Queries for experiment cohorts and arm assignments."""

from pyspark.sql import DataFrame, SparkSession

from ablens.operators import cohorts, households, quality, registers, weighting
from ablens.queries.tables import Tables


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers assigned to each arm and the balanced sample size."""
    return cohorts.arm_sizes(Tables(spark, data_dir).assignments())


def balance_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of exactly equal size from each arm."""
    return cohorts.balance_arms(Tables(spark, data_dir).members())


def stratified_balance_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample equal-sized arms stratified by home city, so their geographic distributions also match."""
    tables = Tables(spark, data_dir)
    members = registers.with_profile(
        tables.members(), tables.read("consumers"), "home_city"
    )
    return cohorts.balance_arms(members, strata=["home_city"])


def rake_arm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match each arm to the population on home city and sign-up year."""
    tables = Tables(spark, data_dir)
    margins = ["home_city", "signup_year"]
    members = registers.with_profile(
        tables.members(), tables.read("consumers"), *margins
    )
    return weighting.rake_weights(members, margins)


def attach_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw order records to assignments, returning one row per record and matching assignment."""
    tables = Tables(spark, data_dir)
    return cohorts.attach_arm(tables.read("food_orders"), tables.assignments())


def enriched_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with their arm, customer profile and restaurant for analysis across all four sources."""
    tables = Tables(spark, data_dir)
    enriched = registers.enrich_orders(
        tables.orders(),
        tables.assignments(),
        tables.read("consumers"),
        tables.read("restaurants"),
    )
    order_cols = ["order_id", "customer_id", "merchant_id", "arm", "amount"]
    consumer_cols = [
        "consumer_name",
        "consumer_created_at",
        "consumer_active",
        "consumer_city",
    ]
    merchant_cols = ["merchant_name", "merchant_cuisine", "merchant_price_range"]
    return enriched.select(*order_cols, *consumer_cols, *merchant_cols)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each arm with at least one order."""
    tables = Tables(spark, data_dir)
    return cohorts.active_users(tables.orders(), tables.members())


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit assignments for customers with multiple arms, duplicate rows, no arm or no profile."""
    tables = Tables(spark, data_dir)
    return quality.audit_assignments(tables.assignments(), tables.read("consumers"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share phones or devices, where the coupon can spill over into control."""
    tables = Tables(spark, data_dir)
    return households.find_linked_accounts(tables.read("consumers"), tables.members())
