"""Experiment results segmented by platform, district, restaurant, basket and sign-up year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from ablens.functions.times import date_literal
from ablens.jobs.user_sketches import store_daily_sketches
from ablens.operators import baskets, segments, sketches
from ablens.operators.registers import with_profile
from ablens.plans.scratch import resolve_output_dir
from ablens.queries.tables import COUPON, Tables


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers, orders, orders per buyer and mean order value per ordering platform and arm."""
    tables = Tables(spark, data_dir)
    return (
        segments.compute_segment_kpis(tables.orders(), tables.members())
        .drop("revenue")
        .orderBy("platform", "arm")
    )


def district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue and revenue per order for each delivery district."""
    return segments.compute_dimension_kpis(Tables(spark, data_dir).facts())


def top_districts_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts by revenue per order."""
    return segments.top_k(district_kpis(spark, data_dir), "revenue_per_order")


def top_districts_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts by order count."""
    return segments.top_k(district_kpis(spark, data_dir), "orders")


def district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district metrics, merging free-text names that differ only in case, whitespace or accents."""
    return segments.merge_spelling_variants(Tables(spark, data_dir).facts())


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, orders and revenue by arm, platform and district with all subtotals, for drill-down."""
    tables = Tables(spark, data_dir)
    return segments.build_kpi_cube(tables.orders(), tables.members())


def restaurant_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms by restaurant cuisine and price range."""
    tables = Tables(spark, data_dir)
    kpis = segments.compute_restaurant_segment_kpis(
        tables.orders(), tables.members(), tables.read("restaurants")
    )
    return kpis.drop("orders_per_user")


def top_restaurants_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by order count for each district and arm."""
    tables = Tables(spark, data_dir)
    return segments.find_top_restaurants(tables.facts(), tables.read("restaurants"))


def basket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute items per basket and price per item for each arm, before and during the campaign."""
    tables = Tables(spark, data_dir)
    in_campaign = (to_date("ordered_at") >= date_literal(COUPON.start)).alias(
        "in_campaign"
    )
    return baskets.compute_basket_kpis(tables.orders(), tables.members(), [in_campaign])


def signup_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and revenue per assigned customer by sign-up year, to compare new and older cohorts."""
    tables = Tables(spark, data_dir)
    members = with_profile(tables.members(), tables.read("consumers"), "signup_year")
    return segments.compute_cohort_conversion(tables.orders(), members, "signup_year")


def approx_segment_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per district and arm, by month and overall, from stored daily sketches."""
    daily_sketches = store_daily_sketches(
        Tables(spark, data_dir).facts(),
        resolve_output_dir(spark, output, "user_sketches"),
    )
    return sketches.estimate_users_by_period(daily_sketches)
