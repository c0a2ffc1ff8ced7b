"""Predictive models and audience segmentation for the next campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ablens.models import amounts, clusters, forecast, propensity, response
from ablens.queries.tables import COUPON, Tables


def repeat_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the coupon's effect on the odds of a repeat purchase, controlling for prior activity."""
    return propensity.estimate_repeat_odds(Tables(spark, data_dir).history(), COUPON)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict each assigned customer's probability of ordering on or after the cutoff to identify churn risk."""
    tables = Tables(spark, data_dir)
    return propensity.predict_purchase_propensity(
        tables.orders(), tables.members(), tables.read("consumers"), COUPON, cutoff
    )


def coupon_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the coupon's uplift in each customer's purchase probability for campaign targeting."""
    tables = Tables(spark, data_dir)
    return propensity.predict_uplift(tables.history(), tables.read("consumers"), COUPON)


def coupon_response_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few customer segments with different treatment effects, each with its rule and an unbiased estimate."""
    tables = Tables(spark, data_dir)
    return response.find_response_segments(
        tables.history(), tables.read("consumers"), COUPON
    )


def order_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's amount from its restaurant, customer and day, including unassigned customers."""
    tables = Tables(spark, data_dir)
    return amounts.predict_amounts(tables.orders(), tables.read("restaurants"))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all buyers into five segments by frequency, average order value and recency."""
    return clusters.cluster_customers(Tables(spark, data_dir).orders())


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 16)
) -> DataFrame:
    """Forecast two weeks of daily orders for each city and arm, alongside actuals."""
    return forecast.forecast_daily_orders(Tables(spark, data_dir).facts(), first_day)
