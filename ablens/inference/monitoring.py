"""Monitor the treatment effect on conversion rate (the share of members who order) over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    datediff,
    exp,
    floor,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from ablens.functions.times import date_literal
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import with_interval
from ablens.operators.cohorts import with_arms
from ablens.operators.temporal import aggregate_by_time


def weekly_lift(
    orders: DataFrame, members: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Return ``rate_target``, ``rate_control`` and their ``diff`` with its confidence interval, per ``week_no``.

    Week 0 begins on the start date. Earlier weeks should show no effect and serve as a randomisation check.
    ``days_observed`` counts days with at least one order. Partial weeks have fewer buyers, so ``change``
    relative to week 0 is only set when ``is_complete`` is true. A declining value suggests a novelty effect.
    """
    day_no = _day_no(design)
    day_bit = call_function("shiftleft", lit(1), pmod(day_no, lit(7)))
    week_no = floor(day_no / 7).cast("int").alias("week_no")
    weekly_activity = aggregate_by_time(
        orders, ["customer_id", week_no], bit_or(day_bit).alias("days")
    )
    buyers = _count_by_arm(
        weekly_activity,
        members,
        design,
        "week_no",
        bit_count(bit_or("days")).alias("days_observed"),
    )

    is_complete = col("days_observed") == 7
    full_week_diff = when(is_complete & (col("week_no") >= 0), col("diff"))
    first_week_diff = F.max(when(col("week_no") == 0, full_week_diff)).over(
        Window.orderBy("week_no")
    )
    weekly_rates = with_interval(
        _compare_rates(buyers.withColumn("is_complete", is_complete), members, design)
    )
    return weekly_rates.withColumn("change", full_week_diff - first_week_diff).orderBy(
        "week_no"
    )


def sequential_test(
    orders: DataFrame,
    members: DataFrame,
    design: ExperimentDesign,
    expected_effect: float = 0.02,
) -> DataFrame:
    """Return ``day_no, rate_target, rate_control, diff, std_error, p_value`` for conversion since the start date.

    There is one row per day with a new conversion. Stopping at the first fixed-horizon p-value below 0.05
    would inflate the false positive rate several-fold. The mixture sequential probability ratio test (mSPRT;
    Johari et al., 2017) gives a p-value that is valid on any day. It is most sensitive near ``expected_effect``.
    """
    day_no = col("day_no")
    first_orders = (
        orders.withColumn("day_no", _day_no(design))
        .groupBy("customer_id")
        .agg(F.min(when(day_no >= 0, day_no)).alias("day_no"))
        .filter(day_no.isNotNull())
    )
    new_buyers = _count_by_arm(first_orders, members, design, "day_no")
    return always_valid_p_values(new_buyers, members, design, expected_effect)


def always_valid_p_values(
    new_buyers: DataFrame,
    members: DataFrame,
    design: ExperimentDesign,
    expected_effect: float = 0.02,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``sequential_test`` from ``target`` and ``control`` counts per ``day_no``, for each ``by`` group."""
    cumulative_window = Window.partitionBy(*by).orderBy("day_no")
    cumulative_buyers = new_buyers.withColumns(
        {arm: F.sum(arm).over(cumulative_window) for arm in design.sides()}
    )
    sampling_var = col("std_error") ** 2
    prior_var = expected_effect**2
    exponent = try_divide(
        prior_var * col("diff") ** 2, 2 * sampling_var * (sampling_var + prior_var)
    )
    null_likelihood_ratio = sqrt(
        try_divide(sampling_var + prior_var, sampling_var)
    ) * exp(-exponent)
    p_value = least(F.min(null_likelihood_ratio).over(cumulative_window), lit(1.0))
    return _compare_rates(cumulative_buyers, members, design).withColumn(
        "p_value", p_value
    )


def _day_no(design: ExperimentDesign) -> Column:
    return datediff("ordered_at", date_literal(design.start))


def _count_by_arm(
    customers: DataFrame,
    members: DataFrame,
    design: ExperimentDesign,
    period_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    return (
        with_arms(customers, design.compared(members))
        .groupBy(period_col)
        .agg(*extra_aggs, *_arm_counts(design))
    )


def _arm_counts(design: ExperimentDesign) -> list[Column]:
    return [count_if(in_arm).alias(arm) for arm, in_arm in design.sides().items()]


def _compare_rates(
    counts: DataFrame, members: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Divide each period's ``target`` and ``control`` counts by arm size and compare the resulting rates."""
    passthrough_cols = [name for name in counts.columns if name not in design.sides()]
    return (
        counts.withColumn("n", members.agg(struct(*_arm_counts(design))).scalar())
        .withColumns(
            {f"rate_{arm}": try_divide(arm, f"n.{arm}") for arm in design.sides()}
        )
        .selectExpr(
            *passthrough_cols,
            "rate_target",
            "rate_control",
            "rate_target - rate_control AS diff",
            """sqrt(
                try_divide(rate_target * (1 - rate_target), n.target)
                    + try_divide(rate_control * (1 - rate_control), n.control)
            ) AS std_error""",
        )
    )
