"""Order data profiling queries: nulls, value distributions, outliers and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession

from ablens.operators import outliers, profiling, sketches
from ablens.operators.cohorts import attach_arm
from ablens.operators.orders import get_latest_versions, standardize_orders
from ablens.queries.tables import Tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each source column of the orders, joined to their experiment arm."""
    tables = Tables(spark, data_dir)
    flags = profiling.to_presence_flags(
        tables.read("food_orders"), keep=["customer_id"]
    )
    return profiling.null_profile(
        attach_arm(flags, tables.members()).withColumnRenamed("arm", "is_target")
    )


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean, approximate median, approximate 95th percentile and max of order values."""
    return profiling.numeric_summary(Tables(spark, data_dir).facts()).drop(
        "value_count"
    )


def amount_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order values with an exact median and 95th percentile, per arm and overall (null arm)."""
    summary = profiling.exact_numeric_summary(
        Tables(spark, data_dir).facts(), by=["arm"], with_total=True
    )
    return summary.withColumnRenamed("value_count", "amount_count")


def approx_district_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 95th percentile of order value per district and arm."""
    summary = profiling.numeric_summary(
        Tables(spark, data_dir).facts(), by=["district", "arm"]
    )
    return summary.selectExpr(
        "district", "arm", "value_count AS amount_count", "p50", "p95"
    )


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of order values with a bin width of 100."""
    return profiling.value_bands(Tables(spark, data_dir).facts())


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their arm, excluding those valued above the exact 95th percentile."""
    tables = Tables(spark, data_dir)
    facts = attach_arm(tables.orders(), tables.members())
    return outliers.trim_outliers(facts).select(
        "order_id", "customer_id", "arm", "amount"
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative sigma clipping to each arm's order values, at three standard deviations from the mean."""
    return outliers.clip_outliers(Tables(spark, data_dir).facts())


def dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, restaurants and districts that appear in at least 0.5% of all order records."""
    raw_orders = Tables(spark, data_dir).read("food_orders")
    return sketches.find_heavy_hitters(
        raw_orders, ["customer_id", "merchant_id", "delivery_address_district"]
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, assigned or not, so duplicates and resends do not inflate metrics."""
    latest = standardize_orders(
        get_latest_versions(Tables(spark, data_dir).read("food_orders"), keep=[])
    )
    return latest.select(
        "order_id", "customer_id", "ordered_at", "amount", "received_at", "versions"
    )
