"""Experiment trends by weekday, time of day and date."""

from pyspark.sql import DataFrame, SparkSession

from ablens.operators import retention, temporal
from ablens.queries.tables import Tables

CUSTOMER_ZONE = "America/Sao_Paulo"


def amount_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean order value for each day of the week."""
    return temporal.amount_by_weekday(Tables(spark, data_dir).facts())


def amount_by_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean order value for each three-hour band of the day."""
    return temporal.amount_by_hour_band(Tables(spark, data_dir).facts())


def local_time_patterns(
    spark: SparkSession, data_dir: str, zone: str = CUSTOMER_ZONE
) -> DataFrame:
    """Aggregate each arm's orders by weekday and three-hour band in the customers' local time zone."""
    return temporal.compute_weekly_pattern(Tables(spark, data_dir).facts(zone))


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, orders and revenue per order across all arms."""
    return temporal.daily_order_value(Tables(spark, data_dir).facts())


def daily_arm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, orders and revenue per order for each arm."""
    return temporal.daily_order_value(Tables(spark, data_dir).facts(), ["arm"])


def cumulative_arm_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative buyers, orders and revenue per arm as of the end of each day."""
    tables = Tables(spark, data_dir)
    return retention.cumulative_results(tables.orders(), tables.members())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention per arm for each week after the week of the first order."""
    tables = Tables(spark, data_dir)
    return retention.weekly_retention(tables.orders(), tables.members())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per arm over rolling 1-, 7- and 28-day windows."""
    tables = Tables(spark, data_dir)
    return retention.rolling_active_users(tables.orders(), tables.members())


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second order for each arm, accounting for right-censored buyers."""
    tables = Tables(spark, data_dir)
    return retention.second_order_survival(tables.orders(), tables.members())
