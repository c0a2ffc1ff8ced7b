"""Treatment effect per assigned customer. All functions take ``history`` from ``ExperimentDesign.history``.

Members with no orders are included with a spend of 0. Excluding them would bias the comparison,
because the treatment affects who orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    covar_samp,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ablens.functions.measures import from_cents
from ablens.functions.stats import sample_variance
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import compare_means, compare_metrics, with_interval
from ablens.plans.ranks import exact_percentile, compute_exact_percentiles, value_counts


def spend_cap(history: DataFrame, percent: int = 99) -> Column:
    """Return the exact percentile of spend across both arms as a scalar subquery."""
    return from_cents(exact_percentile(history, "cents", percent))


def capped_lift(
    history: DataFrame, design: ExperimentDesign, percent: int = 99
) -> DataFrame:
    """Return one row with the difference in mean spend, its 95% confidence interval and total ``extra_revenue``.

    Spend is winsorised at ``cap``, the exact percentile across both arms, so that a single outlier
    in one arm is not mistaken for a treatment effect.
    """
    cap = spend_cap(history, percent)
    comparison = with_interval(compare_means(history, least(from_cents(), cap), design))
    return comparison.select(
        cap.alias("cap"),
        "n_target",
        "n_control",
        "mean_target",
        "mean_control",
        "diff",
        "std_error",
        "ci_low",
        "ci_high",
        (col("diff") * col("n_target")).alias("extra_revenue"),
    )


def adjusted_lift(history: DataFrame, design: ExperimentDesign) -> DataFrame:
    """Return ``estimator, theta, diff, std_error`` for three comparisons of ``spend - theta * prior_spend``.

    ``raw`` uses theta = 0 and ``change`` uses theta = 1. ``adjusted`` (CUPED; Deng et al., 2013) uses the
    regression slope of spend on prior spend, which minimises variance. All three estimate the same effect.
    """
    prior_spend = from_cents("prior_cents")
    spend = from_cents()
    slope = history.select(
        zeroifnull(
            try_divide(covar_samp(prior_spend, spend), sample_variance(prior_spend))
        )
    )
    thetas = {"raw": lit(0.0), "change": lit(1.0), "adjusted": slope.scalar()}
    comparison = compare_metrics(
        history,
        {name: spend - theta * prior_spend for name, theta in thetas.items()},
        design,
    )
    theta = coalesce(
        *[when(col("metric") == name, theta) for name, theta in thetas.items()]
    )
    return comparison.select(
        col("metric").alias("estimator"), theta.alias("theta"), "diff", "std_error"
    )


def quantile_lift(history: DataFrame, design: ExperimentDesign) -> DataFrame:
    """Return ``percentile, spend_target, spend_control, diff`` for each arm's exact spend percentiles 1 to 99."""
    spend_percentiles = (
        compute_exact_percentiles(
            value_counts(history, "cents", ["arm"]), range(1, 100), ["arm"]
        )
        .groupBy(col("percent").alias("percentile"))
        .agg(
            *[
                F.max(when(in_arm, col("value"))).alias(arm)
                for arm, in_arm in design.sides().items()
            ]
        )
    )
    return (
        history.sparkSession.range(1, 100, numPartitions=1)
        .select(col("id").cast("int").alias("percentile"))
        .join(broadcast(spend_percentiles), "percentile", "left")
        .select(
            "percentile",
            from_cents("target").alias("spend_target"),
            from_cents("control").alias("spend_control"),
            from_cents(col("target") - col("control")).alias("diff"),
        )
    )
