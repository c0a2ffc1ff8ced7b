"""Randomisation checks: pre-experiment covariate balance and sample ratio mismatch (SRM)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from ablens.functions.measures import from_cents
from ablens.functions.stats import pooled_z
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import compare_metrics
from ablens.operators.registers import with_account

# Critical z value for p = 0.001. Many segments are tested, so a strict threshold limits false positives.
_SRM_Z_THRESHOLD = 3.29


def check_covariate_balance(
    history: DataFrame, consumers: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Return one row per pre-experiment ``covariate``, with each arm's mean and ``std_diff``.

    The standardised mean difference does not scale with sample size. An absolute value above 0.1 suggests imbalance.
    """
    covariates = {
        "prior_orders": col("prior_orders"),
        "prior_spend": from_cents("prior_cents"),
        "account_days": col("account_days"),
    }
    return compare_metrics(
        with_account(history, consumers, design.start), covariates, design
    ).selectExpr(
        "metric AS covariate",
        "n_target",
        "n_control",
        "mean_target",
        "mean_control",
        "try_divide(diff, sqrt((var_target + var_control) / 2)) AS std_diff",
    )


def check_sample_ratio(
    members: DataFrame, design: ExperimentDesign, dimensions: Sequence[str]
) -> DataFrame:
    """Return ``dimension, segment, n_target, n_control, target_share, z_stat, mismatch`` for each segment.

    Under random assignment, each segment should have the same target share as the remaining members. A
    mismatch indicates an assignment bug, such as one city's list having been loaded for only one arm.
    """
    segments = design.compared(members).select(
        "arm", *[col(name).cast("string") for name in dimensions]
    )
    counts = (
        segments.unpivot("arm", list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            *[
                count_if(in_arm).alias(f"n_{arm}")
                for arm, in_arm in design.sides().items()
            ]
        )
    )
    n_target = col("n_target")
    n_total = col("n_target") + col("n_control")
    window = Window.partitionBy("dimension")
    z_stat = pooled_z(
        n_target,
        n_total,
        F.sum(n_target).over(window) - n_target,
        F.sum(n_total).over(window) - n_total,
    )
    segment_stats = counts.withColumns(
        {"target_share": n_target / n_total, "z_stat": z_stat}
    )
    return segment_stats.withColumn(
        "mismatch", coalesce(F.abs("z_stat") > _SRM_Z_THRESHOLD, lit(False))
    )
