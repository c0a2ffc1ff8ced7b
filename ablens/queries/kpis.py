"""Spend and purchase behavior KPIs per arm, and the underlying customer-level tables."""

from pyspark.sql import DataFrame, SparkSession

from ablens.operators import buyers, kpis, outliers
from ablens.operators.cohorts import balance_arms
from ablens.queries.tables import Tables


def balanced_arm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, repeat purchases, time between orders and weekend share for each equal-sized arm."""
    tables = Tables(spark, data_dir)
    return kpis.arm_scorecard(
        buyers.aggregate_buyer_totals(tables.orders(), balance_arms(tables.members()))
    )


def arm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arm scorecard over all assigned customers, for comparison with the balanced sample."""
    return kpis.arm_scorecard(Tables(spark, data_dir).buyers())


def arm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer count, order count, revenue and average order value for each arm."""
    return kpis.arm_kpis(Tables(spark, data_dir).buyers())


def arm_user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat purchase rate, orders per buyer and spend per buyer for each arm."""
    return kpis.arm_user_kpis(Tables(spark, data_dir).buyers())


def arm_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days between a customer's orders in each arm."""
    return kpis.arm_order_gap(Tables(spark, data_dir).buyers())


def arm_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the experiment's total buyers and orders, and each arm's share of them."""
    return kpis.arm_shares(Tables(spark, data_dir).buyers())


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each arm's orders by weekday versus weekend (Friday to Sunday)."""
    return kpis.weekday_weekend_split(Tables(spark, data_dir).buyers())


def robust_arm_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust spend per buyer for each arm, limiting the influence of outliers without dropping them."""
    return outliers.compute_robust_spend(Tables(spark, data_dir).buyers())


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order count, total spend and repeat purchase flag."""
    return buyers.build_user_rollup(Tables(spark, data_dir).buyers())


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the timestamp of the customer's previous order and the gap in days."""
    tables = Tables(spark, data_dir)
    return buyers.compute_order_gaps(tables.orders(), tables.members())


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value for campaign targeting."""
    tables = Tables(spark, data_dir)
    return buyers.compute_rfm_segments(tables.orders(), tables.members())
