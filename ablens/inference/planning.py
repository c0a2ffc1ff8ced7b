"""Power and break-even analysis for the next campaign. Both take ``history`` from ``ExperimentDesign.history``.

A single outlier can mask the effect on spend, so results are also reported with spend capped at the
exact percentile ``cap_percent``. That threshold is returned as ``cap``.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, least, lit, try_divide, when

from ablens.functions.measures import from_cents
from ablens.functions.stats import Z_95
from ablens.inference.design import ExperimentDesign
from ablens.inference.lift import spend_cap
from ablens.inference.means import compare_metrics, with_interval
from ablens.plans.scratch import materialize


def power_analysis(
    history: DataFrame,
    design: ExperimentDesign,
    lift: float = 0.05,
    power: float = 0.8,
    cap_percent: int = 99,
) -> DataFrame:
    """Return ``metric, cap, baseline, detectable_diff, detectable_lift, members_per_arm`` for conversion and spend.

    ``detectable_diff`` is the minimum detectable effect (MDE) at 5% significance for the given ``power`` and current
    arm sizes. ``members_per_arm`` is the sample size required to detect a relative ``lift`` over control.
    """
    z_sum = Z_95 + NormalDist().inv_cdf(power)
    baseline = col("mean_control")
    mde = col("std_error") * z_sum
    return _compare_outcomes(history, design, cap_percent).select(
        "metric",
        "cap",
        baseline.alias("baseline"),
        mde.alias("detectable_diff"),
        try_divide(mde, baseline).alias("detectable_lift"),
        ceil(
            try_divide(col("var_control") * 2 * z_sum**2, (baseline * lift) ** 2)
        ).alias("members_per_arm"),
    )


def break_even(
    history: DataFrame,
    design: ExperimentDesign,
    margins_pct: Sequence[int] = (10, 15, 20, 25, 30),
    cap_percent: int = 99,
) -> DataFrame:
    """Return ``margin_pct, redeemers, extra_profit, break_even, cap, capped_break_even`` for each margin.

    ``extra_profit`` is the margin on total incremental revenue. Every target member who ordered is assumed to
    have redeemed one coupon, including those who would have ordered anyway, so the break-even coupon cost is that
    profit per redeemer. Each cost has ``_low`` and ``_high`` bounds from the effect's 95% confidence interval.
    """

    def build_revenue_sql(metric: str, estimate: str) -> str:
        return f"max({estimate} * n_target) FILTER (WHERE metric = '{metric}')"

    revenue_exprs = {
        f"{prefix}break_even{suffix}": build_revenue_sql(f"{prefix}spend", estimate)
        for prefix in ("", "capped_")
        for suffix, estimate in (("", "diff"), ("_low", "ci_low"), ("_high", "ci_high"))
    }
    totals = with_interval(_compare_outcomes(history, design, cap_percent)).selectExpr(
        "bigint(round(max(mean_target * n_target) FILTER (WHERE metric = 'conversion'))) AS redeemers",
        "max(cap) AS cap",
        *[f"{expr} AS {name}" for name, expr in revenue_exprs.items()],
    )
    cost_exprs = [
        f"try_divide({name} * margin_pct / 100, redeemers) AS {name}"
        for name in revenue_exprs
    ]
    return totals.withColumn("margin_pct", explode(lit(list(margins_pct)))).selectExpr(
        "margin_pct",
        "redeemers",
        "break_even * margin_pct / 100 AS extra_profit",
        *cost_exprs[:3],
        "cap",
        *cost_exprs[3:],
    )


def _compare_outcomes(
    history: DataFrame, design: ExperimentDesign, cap_percent: int
) -> DataFrame:
    history = materialize(history.select("arm", "row_count", "cents"))
    cap = spend_cap(history, cap_percent)
    metrics = {
        "conversion": (col("row_count") > 0).cast("int"),
        "spend": from_cents(),
        "capped_spend": least(from_cents(), cap),
    }
    return compare_metrics(history, metrics, design).withColumn(
        "cap", when(col("metric") == "capped_spend", cap)
    )
