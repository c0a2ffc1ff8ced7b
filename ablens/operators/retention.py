"""Buyer acquisition and retention over time. Rows with a null timestamp are excluded.

Orders are first aggregated to one row per customer and day or week, so a customer's window partition is
bounded by the date range rather than by their order count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    when,
)

from ablens.functions.measures import from_cents, summed_totals
from ablens.functions.times import week_start
from ablens.operators.cohorts import with_arms
from ablens.operators.temporal import order_date, aggregate_by_time
from ablens.plans.scratch import materialize


def cumulative_results(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Compute cumulative metrics per arm for every day of the experiment, including days without orders.

    Returns ``order_date, arm, new_users, cum_users, cum_orders, cum_revenue, revenue_per_member``.
    """
    is_first_day = col("order_date") == F.min("order_date").over(
        Window.partitionBy("customer_id")
    )
    daily_totals = materialize(
        aggregate_by_time(orders, ["customer_id", order_date()])
        .withColumn("is_first_day", is_first_day)
        .transform(with_arms, members)
        .groupBy("arm", "order_date")
        .agg(count_if("is_first_day").alias("new_users"), *summed_totals())
    )
    date_spine = daily_totals.select(
        sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    filled_totals = (
        members.groupBy("arm")
        .agg(count("*").alias("members"))
        .withColumn("calendar", date_spine)
        .select("arm", "members", explode("calendar").alias("order_date"))
        .join(daily_totals, ["arm", "order_date"], "left")
        .fillna(0)
    )
    cumulative_window = Window.partitionBy("arm").orderBy("order_date")
    cum_revenue = from_cents(F.sum("cents").over(cumulative_window))
    return filled_totals.select(
        "order_date",
        "arm",
        "new_users",
        F.sum("new_users").over(cumulative_window).alias("cum_users"),
        F.sum("orders").over(cumulative_window).alias("cum_orders"),
        cum_revenue.alias("cum_revenue"),
        (cum_revenue / col("members")).alias("revenue_per_member"),
    )


def weekly_retention(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return weekly cohort retention as ``arm, cohort_week, week_no, cohort_users, active_users, retention``.

    A customer's cohort is the Monday of their first week, and ``week_no`` counts the weeks since.
    """
    cohort_window = Window.partitionBy("arm", "cohort_week")
    # Every customer is active in their first week, so that week's count is the cohort size.
    cohort_users = F.max("active_users").over(cohort_window)
    return (
        aggregate_by_time(
            orders, ["customer_id", week_start("ordered_at").alias("week")]
        )
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .transform(with_arms, members)
        .groupBy(
            "arm",
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
        .select(
            "arm",
            "cohort_week",
            "week_no",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(
    orders: DataFrame, members: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct buyers in the trailing ``spans`` days, as ``users_<span>d``, for each day an arm has orders.

    Counts are exact. A customer's active day is carried forward until their next one, so on any date they
    are counted once, by days since their latest order. Active days are aggregated first, so only the
    counts are exploded.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_since_order = col("age")
    return (
        aggregate_by_time(orders, ["customer_id", order_date()])
        .withColumn(
            "stands_for",
            least(datediff(next_order_date, "order_date"), lit(max(spans))),
        )
        .transform(with_arms, members)
        .groupBy("arm", "order_date", "stands_for")
        .agg(count("*").alias("visits"))
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("order_date", "age").alias("order_date"), "arm")
        .agg(
            F.min(days_since_order).alias("youngest"),
            *[
                F.sum(when(days_since_order < span, col("visits"))).alias(
                    f"users_{span}d"
                )
                for span in spans
            ],
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def second_order_survival(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from a buyer's first order to their second, per arm.

    Returns ``arm, wait_days, at_risk, reordered, censored, survival``. A buyer's records are deduplicated by
    order id, keeping the earliest date. A buyer with a single order is censored at the last date in the data.
    """
    dated_orders = orders.filter(isnotnull("order_id")).select(
        "customer_id", "order_id", order_date()
    )
    last_date = dated_orders.select(F.max("order_date")).scalar()
    # Spark also applies the rank limit before the window's shuffle, so a task emits at most two rows per customer.
    first_two_orders = (
        dated_orders.groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("order_date"))
        .filter(isnotnull("order_date"))
        .withColumn(
            "order_no",
            row_number().over(Window.partitionBy("customer_id").orderBy("order_date")),
        )
        .filter("order_no <= 2")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max(when(col("order_no") == 2, col("order_date"))).alias("second_date"),
        )
    )
    event_counts = (
        with_arms(first_two_orders, members)
        .withColumn(
            "wait_days", datediff(coalesce("second_date", last_date), "first_date")
        )
        .groupBy("arm", "wait_days")
        .agg(
            count("second_date").alias("reordered"),
            count_if(isnull("second_date")).alias("censored"),
        )
    )
    arm_window = Window.partitionBy("arm")
    at_risk = F.sum(col("reordered") + col("censored")).over(
        arm_window.orderBy(desc("wait_days"))
    )
    survival = product(1 - col("reordered") / col("at_risk")).over(
        arm_window.orderBy("wait_days")
    )
    risk_table = event_counts.select(
        "arm", "wait_days", at_risk.alias("at_risk"), "reordered", "censored"
    )
    return risk_table.withColumn("survival", survival)
