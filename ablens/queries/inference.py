"""Hypothesis tests and treatment effect estimates for the coupon experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from ablens.functions.times import date_literal
from ablens.inference import (
    bootstrap,
    diagnostics,
    interference,
    lift,
    monitoring,
    planning,
    significance,
)
from ablens.operators.buyers import build_user_rollup
from ablens.operators.registers import with_profile
from ablens.queries.tables import COUPON, SECOND_COUPON, SECOND_COUPON_END, Tables
from ablens.sources.order_export import get_last_delivered_orders


def buyer_mean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean spend and mean order count per buyer differ between coupon and control."""
    return significance.mean_test(
        build_user_rollup(Tables(spark, data_dir).buyers()), COUPON
    )


def repeat_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the repeat purchase rate differs between coupon and control."""
    result = significance.proportion_test(
        build_user_rollup(Tables(spark, data_dir).buyers()), COUPON
    )
    return result.withColumnsRenamed(
        {"hits_target": "repeat_target", "hits_control": "repeat_control"}
    )


def ticket_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether average order value differs between arms, accounting for within-customer correlation."""
    return significance.ticket_ratio_test(Tables(spark, data_dir).buyers(), COUPON)


def spend_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether coupon customers tend to spend more, using a rank test that is robust to outliers."""
    return significance.rank_test(Tables(spark, data_dir).history(), COUPON)


def district_lift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the lift in buyer spend in each district, correcting for multiple comparisons."""
    return significance.segment_lift_tests(
        Tables(spark, data_dir).buyers("district"), COUPON
    )


def aa_split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the repeat-rate test for false positives on 200 random A/A splits of the control arm."""
    return significance.aa_split_test(Tables(spark, data_dir).buyers(), COUPON)


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-period covariate balance between arms on orders, spend and account age."""
    tables = Tables(spark, data_dir)
    return diagnostics.check_covariate_balance(
        tables.history(), tables.read("consumers"), COUPON
    )


def capped_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per assigned customer and in total, capping spend at the 99th percentile."""
    return lift.capped_lift(Tables(spark, data_dir).history(), COUPON)


def pre_period_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend lift, adjusting for each customer's pre-period spend to reduce variance."""
    return lift.adjusted_lift(Tables(spark, data_dir).history(), COUPON)


def spend_quantile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile treatment effects by comparing spend percentiles between arms."""
    return lift.quantile_lift(Tables(spark, data_dir).history(), COUPON)


def bootstrap_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for spend lift without assuming normality."""
    return bootstrap.bootstrap_lift(Tables(spark, data_dir).history(), COUPON)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch by home city and sign-up year."""
    tables = Tables(spark, data_dir)
    dimensions = ["home_city", "signup_year"]
    members = with_profile(tables.members(), tables.read("consumers"), *dimensions)
    return diagnostics.check_sample_ratio(members, COUPON, dimensions)


def weekly_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly conversion lift to show whether the effect decays."""
    tables = Tables(spark, data_dir)
    return monitoring.weekly_lift(tables.orders(), tables.members(), COUPON)


def sequential_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily always-valid p-value for conversion lift, allowing continuous monitoring."""
    tables = Tables(spark, data_dir)
    return monitoring.sequential_test(tables.orders(), tables.members(), COUPON)


def experiment_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute this experiment's minimum detectable effects and the sample size required for the next one."""
    return planning.power_analysis(Tables(spark, data_dir).history(), COUPON)


def coupon_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even coupon cost per buyer for each profit margin."""
    return planning.break_even(Tables(spark, data_dir).history(), COUPON)


def household_clean_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lift with and without linked accounts that span both arms, to assess spillover bias."""
    tables = Tables(spark, data_dir)
    return interference.household_spillover_lift(
        tables.orders(), tables.members(), tables.read("consumers"), COUPON
    )


def campaign_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the first coupon's carryover effect in March and the effect of a second coupon."""
    tables = Tables(spark, data_dir)
    orders = get_last_delivered_orders(tables.read("order_json_lines"))
    orders = orders.filter(to_date("ordered_at") <= date_literal(SECOND_COUPON_END))
    return interference.campaign_carryover(
        orders, tables.members(), tables.second_members(), SECOND_COUPON
    )
