"""Difference-in-means comparisons of per-customer metrics between two arms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ablens.functions.stats import Z_95, sample_variance, student_p_value
from ablens.inference.design import ExperimentDesign


def compare_means(
    customers: DataFrame,
    value: Column,
    design: ExperimentDesign,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each arm's ``n_*``, ``mean_*`` and ``var_*``, plus ``diff`` and ``std_error``, per ``by`` group.

    Null values are ignored. The standard error does not assume equal variances.
    """
    customer_values = customers.withColumn("_value", value)
    return _with_difference(
        customer_values.groupBy(*by).agg(*_moment_aggregates("_value", design))
    )


def compare_metrics(
    customers: DataFrame, metrics: Mapping[str, Column], design: ExperimentDesign
) -> DataFrame:
    """Compute the ``compare_means`` statistics in a single pass, with one row per ``metric`` even for empty input."""
    metric_structs = [
        struct(lit(name).alias("metric"), *_moment_aggregates(f"_{name}", design))
        for name in metrics
    ]
    customer_values = customers.withColumns(
        {f"_{name}": value for name, value in metrics.items()}
    )
    return _with_difference(
        customer_values.agg(array(*metric_structs).alias("rows")).select(inline("rows"))
    )


def with_interval(comparison: DataFrame) -> DataFrame:
    """Add ``ci_low`` and ``ci_high``, the 95% confidence interval for ``diff`` (normal approximation)."""
    return comparison.selectExpr(
        "*",
        f"diff - {Z_95} * std_error AS ci_low",
        f"diff + {Z_95} * std_error AS ci_high",
    )


def with_welch_test(comparison: DataFrame) -> DataFrame:
    """Add Welch's ``t_stat``, the Welch–Satterthwaite ``dof`` and the two-sided ``p_value``."""
    dof = expr("""try_divide(
            pow(std_error, 4),
            try_divide(pow(var_target, 2), pow(n_target, 2) * (n_target - 1))
                + try_divide(pow(var_control, 2), pow(n_control, 2) * (n_control - 1))
        )""")
    welch_stats = comparison.withColumns(
        {"t_stat": try_divide("diff", "std_error"), "dof": dof}
    )
    return welch_stats.withColumn("p_value", student_p_value(col("t_stat"), col("dof")))


def _moment_aggregates(value_col: str, design: ExperimentDesign) -> list[Column]:
    moments = []
    for arm, in_arm in design.sides().items():
        arm_value = when(in_arm, col(value_col))
        moments += [
            count(arm_value).alias(f"n_{arm}"),
            avg(arm_value).alias(f"mean_{arm}"),
            sample_variance(arm_value).alias(f"var_{arm}"),
        ]
    return moments


def _with_difference(moments: DataFrame) -> DataFrame:
    return moments.selectExpr(
        "*",
        "mean_target - mean_control AS diff",
        "sqrt(try_divide(var_target, n_target) + try_divide(var_control, n_control)) AS std_error",
    )
