"""Interference effects: spillover between linked accounts and carryover between campaigns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    split,
    struct,
    when,
)

from ablens.functions.measures import from_cents
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import compare_metrics
from ablens.operators.cohorts import filter_single_arm_members
from ablens.operators.households import find_linked_accounts


def household_spillover_lift(
    orders: DataFrame,
    members: DataFrame,
    consumers: DataFrame,
    design: ExperimentDesign,
) -> DataFrame:
    """Return ``population, metric, n_target, n_control, diff, std_error, diff_vs_all`` for spend and conversion.

    A group of linked accounts that spans both arms is ``mixed``: its control members may share the coupon,
    which dilutes the measured effect. ``diff_vs_all`` for the ``clean`` groups estimates that dilution.
    """
    account_groups = find_linked_accounts(consumers, design.compared(members)).select(
        "customer_id", "group_arms"
    )
    customer_arm_count = count("*").over(Window.partitionBy("customer_id"))
    history = design.history(orders, members).join(
        account_groups, "customer_id", "left"
    )
    history = history.withColumn(
        "is_mixed", greatest("group_arms", customer_arm_count) > 1
    )

    populations = {
        "all": lit(True),
        "clean": ~col("is_mixed"),
        "mixed": col("is_mixed"),
    }
    overall_diff = F.max(when(col("population") == "all", col("diff"))).over(
        Window.partitionBy("metric")
    )
    comparison = _compare_subsets(history, "population", populations, design)
    return comparison.withColumn("diff_vs_all", col("diff") - overall_diff)


def campaign_carryover(
    orders: DataFrame,
    first_members: DataFrame,
    second_members: DataFrame,
    second_design: ExperimentDesign,
) -> DataFrame:
    """Return ``effect, metric, n_treated, n_baseline, diff, std_error`` for second-campaign spend and conversion.

    ``fresh`` is the second coupon's effect on customers who did not receive the first, and ``repeat`` its effect
    on those who did. ``lasting`` is the first coupon's effect on those who did not receive the second. Only
    customers in exactly one of the two arms in each campaign are included. Both campaigns must use the same arm labels.
    """
    first_cohort, second_cohort = (
        filter_single_arm_members(second_design.compared(members))
        for members in (first_members, second_members)
    )
    history = second_design.history(
        orders,
        second_cohort.join(
            first_cohort.withColumnRenamed("arm", "first_arm"), "customer_id"
        ),
    )

    def build_contrast(effect: str, condition: Column, arm_col: str) -> Column:
        return struct(
            when(condition, effect).alias("contrast"), col(arm_col).alias("arm")
        )

    contrasts = array(
        build_contrast("fresh", col("first_arm") == second_design.control, "arm"),
        build_contrast("lasting", col("arm") == second_design.control, "first_arm"),
        build_contrast("repeat", col("first_arm") == second_design.target, "arm"),
    )
    effects = {name: col("contrast") == name for name in ("fresh", "lasting", "repeat")}
    comparison = _compare_subsets(
        history.select("row_count", "cents", inline(contrasts)),
        "effect",
        effects,
        second_design,
    )
    return comparison.withColumnsRenamed(
        {"n_target": "n_treated", "n_control": "n_baseline"}
    )


def _compare_subsets(
    history: DataFrame,
    label_col: str,
    subsets: Mapping[str, Column],
    design: ExperimentDesign,
) -> DataFrame:
    """Compare uncapped spend and conversion within each subset in a single pass, including empty subsets."""
    outcomes = {"spend": from_cents(), "conversion": (col("row_count") > 0).cast("int")}
    metrics = {
        f"{subset}_{metric}": when(in_subset, value)
        for subset, in_subset in subsets.items()
        for metric, value in outcomes.items()
    }
    name_parts = split("metric", "_")
    return compare_metrics(history, metrics, design).select(
        name_parts[0].alias(label_col),
        name_parts[1].alias("metric"),
        "n_target",
        "n_control",
        "diff",
        "std_error",
    )
