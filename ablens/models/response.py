"""Interpretable customer segments with heterogeneous treatment effects.

Uses an honest causal tree (Athey and Imbens, 2016): splits are selected on one half of the members (the
discovery sample) and effects are estimated on the other half (the holdout sample). Searching many
candidate splits therefore does not inflate the reported effects.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    regr_slope,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ablens.functions.hashing import seeded_hash
from ablens.functions.measures import from_cents
from ablens.functions.stats import Z_95
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import with_interval
from ablens.operators.registers import with_account
from ablens.plans.ranks import compute_exact_percentiles, value_counts
from ablens.plans.scratch import materialize


@dataclass(frozen=True)
class Split:
    """A binary split on a customer feature, with the SQL predicate for each branch."""

    feature: str
    yes: str
    no: str


SPLITS = (
    *[
        Split(
            "account_days",
            f"account_days < {days}",
            f"(account_days >= {days} OR account_days IS NULL)",
        )
        for days in (90, 180, 270, 365, 545, 730, 1095)
    ],
    *[
        Split("prior_orders", f"prior_orders < {n}", f"prior_orders >= {n}")
        for n in (1, 2, 3, 5)
    ],
    *[
        Split("prior_spend", f"prior_spend < {spend}", f"prior_spend >= {spend}")
        for spend in (50, 100, 200)
    ],
    Split("active", "active IS FALSE", "active IS NOT FALSE"),
)

# Split requirements: members per arm in each branch, and effect difference between branches in standard errors.
_MIN_SEGMENT_MEMBERS = 30
_MIN_SPLIT_CONTRAST = 2.0

_GROUPING_COLUMNS = ["segment_no", "discovery", "capped"]

# Path from the root to a segment, as (index into SPLITS, branch taken) pairs.
_TreePath = tuple[tuple[int, bool], ...]


def find_response_segments(
    history: DataFrame,
    consumers: DataFrame,
    design: ExperimentDesign,
    depth: int = 2,
    seed: int = 7,
    cap_percentile: int = 99,
) -> DataFrame:
    """Split all members into up to ``2 ** depth`` segments and estimate incremental orders per member in each.

    ``rule`` is a SQL predicate on pre-experiment features. ``discovery_diff`` is the effect in the
    discovery sample; ``diff``, ``std_error`` and the confidence interval come from the holdout sample,
    whose arm sizes are ``n_target`` and ``n_control``. ``confirmed`` means the interval excludes 0 in the
    direction of ``discovery_diff``. ``differs_from_rest`` means the effect differs significantly from
    that of the other segments.

    Holdout estimates count every order. The split search, and therefore ``discovery_diff``, winsorizes
    order counts at ``cap_percentile`` so that a single outlier account cannot determine a split. The
    threshold is returned as ``cap``, and the winsorized holdout effect as ``capped_diff``.
    """
    stats, cap = _aggregate_outcome_stats(
        with_account(history, consumers, design.start), seed, cap_percentile
    )
    paths: list[_TreePath] = [()]
    for _ in range(depth):
        best_splits = _find_best_splits(
            stats.filter("discovery AND capped").withColumn(
                "segment_no", _assign_segment_number(paths)
            ),
            design,
        )
        paths = [
            child
            for segment_no, path in enumerate(paths, 1)
            for child in _expand_path(path, best_splits.get(segment_no))
        ]

    effects = _estimate_effects(
        stats.withColumn("segment_no", _assign_segment_number(paths)),
        _GROUPING_COLUMNS,
        design,
    )
    segments = effects.groupBy("segment_no").agg(
        expr("sum(n_target + n_control) FILTER (WHERE capped) AS members"),
        lit(cap).cast("long").alias("cap"),
        expr("max(diff) FILTER (WHERE discovery AND capped) AS discovery_diff"),
        expr("max(diff) FILTER (WHERE NOT discovery AND capped) AS capped_diff"),
        *[
            expr(f"max({name}) FILTER (WHERE NOT discovery AND NOT capped) AS {name}")
            for name in ("n_target", "n_control", "diff", "std_error")
        ],
    )
    rule = element_at(lit([_path_to_sql(path) for path in paths]), col("segment_no"))
    confirmed = col("diff") * signum("discovery_diff") > Z_95 * col("std_error")
    return (
        with_interval(
            segments.select("segment_no", rule.alias("rule"), *segments.columns[1:])
        )
        .withColumns(
            {"confirmed": confirmed, "differs_from_rest": _differs_from_rest()}
        )
        .fillna(False)
        .orderBy("segment_no")
    )


def _aggregate_outcome_stats(
    members: DataFrame, seed: int, cap_percentile: int
) -> tuple[DataFrame, int]:
    """Return sufficient statistics for the outcome, and the order count cap.

    Members are grouped by their branch on every candidate split, giving a few thousand rows at most.
    The outcome is the order count since the start, both ``capped`` and uncapped, regression-adjusted for
    prior orders (CUPED). The adjustment is independent of the arm, so it only reduces variance.
    """
    members = materialize(
        members.select(
            "arm",
            "orders",
            "prior_orders",
            "account_days",
            "active",
            from_cents("prior_cents").alias("prior_spend"),
            (seeded_hash("customer_id", seed) < "8").alias("discovery"),
        )
    )
    discovery = members.filter("discovery")
    percentile = compute_exact_percentiles(
        value_counts(discovery, "orders"), [cap_percentile]
    ).first()
    cap = max(percentile.value, 1) if percentile else 1
    capped_orders = least("orders", lit(cap))
    capped_prior = least("prior_orders", lit(cap))
    slope = discovery.select(regr_slope(capped_orders, capped_prior)).first()[0] or 0.0
    outcome = when(col("capped"), capped_orders - slope * capped_prior).otherwise(
        col("orders") - slope * col("prior_orders")
    )
    stats = (
        members.withColumn(
            "answers", array(*[expr(f"({split.yes}) IS TRUE") for split in SPLITS])
        )
        .withColumn("capped", explode(lit([False, True])))
        .groupBy("discovery", "capped", "arm", "answers")
        .agg(
            count("*").alias("n"),
            F.sum(outcome).alias("total"),
            F.sum(outcome * outcome).alias("squares"),
        )
    )
    return materialize(stats), cap


def _estimate_effects(
    stats: DataFrame, by: list[str], design: ExperimentDesign
) -> DataFrame:
    moments = []
    for side, is_side in design.sides().items():
        n, total, sum_squares = (
            F.sum(when(is_side, col(name))) for name in ("n", "total", "squares")
        )
        moments += [
            zeroifnull(n).alias(f"n_{side}"),
            (total / n).alias(f"mean_{side}"),
            try_divide(F.abs(sum_squares - total * total / n) / n, n - 1).alias(
                f"noise_{side}"
            ),
        ]
    return (
        stats.groupBy(*by)
        .agg(*moments)
        .selectExpr(
            *by,
            "n_target",
            "n_control",
            "mean_target - mean_control AS diff",
            "sqrt(noise_target + noise_control) AS std_error",
        )
    )


def _find_best_splits(stats: DataFrame, design: ExperimentDesign) -> dict[int, int]:
    """Map each splittable segment to the index of the split with the largest standardized effect difference."""
    branch_stats = stats.select("*", posexplode("answers").alias("question", "answer"))
    best_splits = (
        _estimate_effects(branch_stats, ["segment_no", "question", "answer"], design)
        .filter(least("n_target", "n_control") >= _MIN_SEGMENT_MEMBERS)
        .groupBy("segment_no", "question")
        .agg(
            expr(
                "round(try_divide(max(diff) - min(diff), sqrt(sum(pow(std_error, 2)))), 9) AS contrast"
            )
        )
        .filter(col("contrast") >= _MIN_SPLIT_CONTRAST)
        .groupBy("segment_no")
        .agg(max_by("question", struct("contrast", "question")))
    )
    return dict(best_splits.collect())


def _expand_path(path: _TreePath, split_index: int | None) -> list[_TreePath]:
    return (
        [path]
        if split_index is None
        else [(*path, (split_index, branch)) for branch in (True, False)]
    )


def _assign_segment_number(paths: list[_TreePath]) -> Column:
    conditions = [
        " AND ".join(f"answers[{index}] = {branch}" for index, branch in path) or "true"
        for path in paths
    ]
    return expr(f"int(array_position(array({', '.join(conditions)}), true))")


def _path_to_sql(path: _TreePath) -> str:
    """Convert a path to a SQL predicate, keeping each feature's last (tightest) bound in each direction."""
    bounds = {
        (SPLITS[index].feature, branch): (
            SPLITS[index].yes if branch else SPLITS[index].no
        )
        for index, branch in path
    }
    return " AND ".join(bounds.values()) or "true"


def _differs_from_rest() -> Column:
    """Test whether a segment's effect differs significantly from the size-weighted effect of the others."""

    def sum_other_segments(value: Column) -> Column:
        global_window = Window.partitionBy()
        return F.sum(value).over(global_window) - value

    members = col("members")
    diff = col("diff")
    std_error = col("std_error")
    rest_diff = try_divide(
        sum_other_segments(members * diff), sum_other_segments(members)
    )
    rest_variance = try_divide(
        sum_other_segments((members * std_error) ** 2), sum_other_segments(members) ** 2
    )
    return F.abs(diff - rest_diff) > Z_95 * sqrt(std_error**2 + rest_variance)
