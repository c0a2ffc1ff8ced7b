"""Customer and restaurant dimension tables, which contain duplicate keys, and their joins to orders."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, year

from ablens.functions.times import date_literal
from ablens.operators.cohorts import attach_arm
from ablens.plans.joins import many_to_many_join

_CONSUMER_COLUMN_MAPPING = {
    "customer_id": "customer_id",
    "customer_name": "consumer_name",
    "home_city": "consumer_city",
}
_MERCHANT_COLUMN_MAPPING = {
    "id": "merchant_id",
    "restaurant_name": "merchant_name",
    "merchant_city": "merchant_city",
}


def build_customer_profiles(consumers: DataFrame) -> DataFrame:
    """Return one row per customer with the minimum city, earliest sign-up, and whether any record is active."""
    return consumers.groupBy("customer_id").agg(
        F.min("home_city").alias("home_city"),
        F.min("created_at").alias("signed_up_at"),
        year(F.min("created_at")).alias("signup_year"),
        F.max("active").alias("active"),
    )


def with_profile(members: DataFrame, consumers: DataFrame, *columns: str) -> DataFrame:
    """Add columns from ``build_customer_profiles`` to a per-member table; null for unregistered customers."""
    return members.join(
        build_customer_profiles(consumers).select("customer_id", *columns),
        "customer_id",
        "left",
    )


def with_account(
    members: DataFrame, consumers: DataFrame, as_of_date: date
) -> DataFrame:
    """Add ``active`` and ``account_days``, the account age on ``as_of_date``; null where unknown."""
    account_age = datediff(date_literal(as_of_date), "signed_up_at")
    member_profiles = with_profile(members, consumers, "active", "signed_up_at")
    return member_profiles.withColumn("account_days", account_age).drop("signed_up_at")


def build_restaurant_profiles(restaurants: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``merchant_id``, taking the minimum of each column, so that joins do not fan out."""
    return restaurants.groupBy(col("id").alias("merchant_id")).agg(
        *[F.min(name).alias(name) for name in columns]
    )


def with_consumers(
    df: DataFrame, consumers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join all matching customer records as ``consumer_*`` columns."""
    consumer_dim = _prefix_columns(consumers, "consumer", _CONSUMER_COLUMN_MAPPING)
    return many_to_many_join(
        df, consumer_dim, ["customer_id"], "left", keys_from=keys_from
    )


def with_merchants(
    df: DataFrame, restaurants: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join all matching restaurant records as ``merchant_*`` columns."""
    merchant_dim = _prefix_columns(restaurants, "merchant", _MERCHANT_COLUMN_MAPPING)
    return many_to_many_join(
        df, merchant_dim, ["merchant_id"], "left", keys_from=keys_from
    )


def enrich_orders(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    restaurants: DataFrame,
) -> DataFrame:
    """Join assigned orders to their arm, customer and restaurant. Duplicate keys in any table multiply rows."""
    assigned_orders = attach_arm(orders, assignments, repeats=True)
    return with_merchants(
        with_consumers(assigned_orders, consumers, orders), restaurants, orders
    )


def _prefix_columns(
    df: DataFrame, prefix: str, overrides: Mapping[str, str]
) -> DataFrame:
    return df.toDF(*[overrides.get(name, f"{prefix}_{name}") for name in df.columns])
