"""Outlier handling that keeps data entry errors and very large accounts from dominating a comparison.

The iterative methods run on a checkpointed table of distinct values and their counts. Each iteration is
one Spark aggregation over that table that returns a row per arm, and all decisions use exact arithmetic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, sqrt, try_element_at, when

from ablens.functions.measures import from_cents, to_cents
from ablens.functions.text import quoted
from ablens.plans.ranks import exact_percentile, compute_exact_percentiles, value_counts
from ablens.plans.scratch import materialize

# Huber's tuning constant for 95% efficiency, times the factor that turns a MAD into a standard deviation.
HUBER_LIMIT_PER_MAD = Fraction("1.345") * Fraction("1.4826")


def trim_outliers(
    df: DataFrame, column: str = "amount", percent: int = 95
) -> DataFrame:
    """Drop rows whose value exceeds the exact percentile. Ties and nulls are kept."""
    value = col(quoted(column))
    return df.filter(value.isNull() | (value <= exact_percentile(df, value, percent)))


def clip_outliers(facts: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Sigma-clip each arm: drop amounts over ``num_stddevs`` standard deviations from the mean until convergence.

    Returns ``arm, rounds, kept, dropped`` and ``min_value, mean_value, max_value, std_dev`` of the kept
    amounts, where ``rounds`` is the number of iterations that dropped at least one amount.
    """
    if num_stddevs < 1:
        raise ValueError("Below one deviation, a pass could drop every amount")
    counts = materialize(value_counts(facts, to_cents(), ["arm"]))
    history = {row.arm: [row] for row in _compute_power_sums(counts).collect()}
    while ranges := {
        arm: bounds
        for arm, rows in history.items()
        if (bounds := _next_clip_bounds(rows[-1], num_stddevs))
    }:
        bounds = _lookup_by_arm(ranges)
        for row in _compute_power_sums(
            counts.filter(col("value").between(bounds[0], bounds[1]))
        ).collect():
            history[row.arm].append(row)

    bounds = _lookup_by_arm(
        {arm: [rows[-1].low, rows[-1].high] for arm, rows in history.items()}
    )
    clip_stats = _lookup_by_arm(
        {arm: [len(rows) - 1, rows[0].n] for arm, rows in history.items()}
    )
    variance = _lookup_by_arm(
        {arm: [_variance(rows[-1])] for arm, rows in history.items()}, "double"
    )[0]
    return _compute_power_sums(
        counts.filter(col("value").between(bounds[0], bounds[1]))
    ).select(
        "arm",
        clip_stats[0].cast("int").alias("rounds"),
        col("n").alias("kept"),
        (clip_stats[1] - col("n")).alias("dropped"),
        from_cents("low").alias("min_value"),
        from_cents(col("total").cast("double") / col("n")).alias("mean_value"),
        from_cents("high").alias("max_value"),
        from_cents(sqrt(variance)).alias("std_dev"),
    )


def compute_robust_spend(buyers: DataFrame) -> DataFrame:
    """Return ``arm, users, median_spend, mad, robust_mean`` for buyers with a non-null amount.

    The robust mean is the Huber M-estimate: it includes every buyer but caps residuals at about two MADs.
    """
    counts = materialize(value_counts(buyers, "cents", ["arm"]))
    medians = _collect_medians(counts)
    median = _lookup_by_arm({arm: [value] for arm, value in medians.items()})[0]
    mads = _collect_medians(counts.withColumn("value", F.abs(col("value") - median)))
    solvers = {
        arm: _HuberSolver(Fraction(medians[arm]), HUBER_LIMIT_PER_MAD * mads[arm])
        for arm in medians
    }

    while ranges := {
        arm: solver.window() for arm, solver in solvers.items() if not solver.is_done()
    }:
        bounds, value, weight = _lookup_by_arm(ranges), col("value"), col("weight")
        is_inlier = value.between(bounds[0], bounds[1])
        arm_stats = (
            counts.filter(bounds.isNotNull())
            .groupBy("arm")
            .agg(
                F.sum(
                    when(value < bounds[0], -weight)
                    .when(value > bounds[1], weight)
                    .otherwise(0)
                ).alias("lean"),
                F.sum(when(is_inlier, weight).otherwise(0)).alias("n"),
                F.sum(
                    when(is_inlier, value.cast("decimal(19,0)") * weight).otherwise(0)
                ).alias("total"),
            )
        )
        for row in arm_stats.collect():
            solvers[row.arm].step(row.n, int(row.total), row.lean)

    estimates = _lookup_by_arm(
        {arm: [medians[arm], mads[arm], float(solvers[arm].centre)] for arm in medians},
        "double",
    )
    return (
        counts.groupBy("arm")
        .agg(F.sum("weight").alias("users"))
        .withColumns(
            {
                name: from_cents(estimates[i])
                for i, name in enumerate(["median_spend", "mad", "robust_mean"])
            }
        )
    )


@dataclass
class _HuberSolver:
    """Newton solver for the decreasing, piecewise linear Huber score. Converges within a few iterations.

    The signs of previous scores bracket the root. A step that would leave the bracket falls back to bisection.
    """

    centre: Fraction
    limit: Fraction
    above: Fraction | float = -math.inf
    below: Fraction | float = math.inf
    balanced: bool = False

    def is_done(self) -> bool:
        return self.balanced or self.limit == 0

    def window(self) -> list[int]:
        """Return the inclusive bounds of the inliers, whose residuals are not capped."""
        return [
            math.ceil(self.centre - self.limit),
            math.floor(self.centre + self.limit),
        ]

    def step(self, inlier_count: int, inlier_sum: int, tail_imbalance: int) -> None:
        """Run one iteration. ``tail_imbalance`` is the count above the window minus the count below it."""
        score = inlier_sum - inlier_count * self.centre + tail_imbalance * self.limit
        if score == 0:
            self.balanced = True
            return
        if score > 0:
            self.above = self.centre
        else:
            self.below = self.centre
        self.centre += score / max(inlier_count, 1)
        if not self.above < self.centre < self.below:
            self.centre = (self.above + self.below) / 2


def _compute_power_sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("arm").agg(
        F.sum("weight").alias("n"),
        expr("sum(CAST(value AS DECIMAL(19, 0)) * weight)").alias("total"),
        expr("sum(CAST(value AS DECIMAL(19, 0)) * value * weight)").alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _scaled_sum_of_squares(sums: Row) -> int:
    """Return n times the sum of squared deviations from the mean."""
    return sums.n * int(sums.squares) - int(sums.total) ** 2


def _variance(sums: Row) -> float | None:
    return (
        _scaled_sum_of_squares(sums) / (sums.n * (sums.n - 1)) if sums.n > 1 else None
    )


def _next_clip_bounds(sums: Row, num_stddevs: float) -> list[int] | None:
    """Return the next iteration's inclusive bounds in cents, or None if it would drop nothing."""
    if sums.n < 2:
        return None
    margin = math.isqrt(
        math.floor(
            Fraction(num_stddevs) ** 2
            * sums.n
            * _scaled_sum_of_squares(sums)
            / (sums.n - 1)
        )
    )
    low = max(sums.low, math.ceil(Fraction(int(sums.total) - margin, sums.n)))
    high = min(sums.high, math.floor(Fraction(int(sums.total) + margin, sums.n)))
    return None if (low, high) == (sums.low, sums.high) else [low, high]


def _collect_medians(counts: DataFrame) -> dict[str, int]:
    return {
        row.arm: row.value
        for row in compute_exact_percentiles(counts, [50], ["arm"]).collect()
    }


def _lookup_by_arm(
    values_by_arm: Mapping[str, list], element_type: str = "long"
) -> Column:
    """Return an array column with the values for each row's arm, or null if the arm is not in the mapping."""
    entries = [
        lit(item) for arm, values in values_by_arm.items() for item in (arm, values)
    ]
    return try_element_at(
        create_map(*entries).cast(f"map<string, array<{element_type}>>"), col("arm")
    )
