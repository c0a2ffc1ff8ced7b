"""Significance tests. ``buyers`` comes from ``aggregate_buyer_totals`` and ``history`` from ``ExperimentDesign.history``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from ablens.functions.hashing import seeded_hash
from ablens.functions.measures import from_cents
from ablens.functions.stats import Z_95, normal_p_value, pooled_z
from ablens.inference.design import ExperimentDesign
from ablens.inference.means import compare_means, compare_metrics, with_welch_test
from ablens.operators.buyers import is_repeat
from ablens.plans.ranks import with_running_min, with_running_sum
from ablens.plans.scratch import materialize
from ablens.plans.sizes import get_parallelism


def mean_test(
    customers: DataFrame,
    design: ExperimentDesign,
    metrics: Sequence[str] = ("orders", "revenue"),
) -> DataFrame:
    """Run Welch's t-test on each per-customer metric, such as those from ``build_user_rollup``.

    Returns ``metric, n_target, n_control, diff, t_stat, dof, p_value``. Null values are ignored.
    """
    comparison = compare_metrics(
        customers, {name: col(name) for name in metrics}, design
    )
    return with_welch_test(comparison).select(
        "metric", "n_target", "n_control", "diff", "t_stat", "dof", "p_value"
    )


def proportion_test(
    customers: DataFrame, design: ExperimentDesign, flag: str = "is_repeat"
) -> DataFrame:
    """Run a pooled two-proportion z-test on a boolean or 0/1 per-customer column.

    Returns one row: ``n_target, n_control, hits_target, hits_control, diff, z_stat, p_value``.
    """
    sides = design.sides().items()
    is_success = col(flag).cast("boolean")
    counts = customers.agg(
        *[count_if(is_side).alias(f"n_{side}") for side, is_side in sides],
        *[
            count_if(is_side & is_success).alias(f"hits_{side}")
            for side, is_side in sides
        ],
    )
    return counts.withColumns(
        {
            "diff": try_divide("hits_target", "n_target")
            - try_divide("hits_control", "n_control"),
            "z_stat": pooled_z(
                *map(col, ["hits_target", "n_target", "hits_control", "n_control"])
            ),
        }
    ).withColumn("p_value", normal_p_value(col("z_stat")))


def ticket_ratio_test(buyers: DataFrame, design: ExperimentDesign) -> DataFrame:
    """Test revenue per order and return one row: ``ratio_target, ratio_control, diff, std_error, z_stat``.

    A customer's orders are correlated, so treating them as independent would overstate significance.
    The delta method instead estimates the variance from each buyer's residual against their arm's ratio.
    """
    buyers = buyers.select("arm", "orders", zeroifnull("cents").alias("cents"))
    orders, cents = col("orders"), col("cents")
    sides = design.sides().items()
    ratios = [
        try_divide(F.sum(when(is_side, cents)), F.sum(when(is_side, orders))).alias(
            side
        )
        for side, is_side in sides
    ]
    variances = [
        try_divide(
            var_samp(when(is_side, cents - col(f"ratio.{side}") * orders)),
            count_if(is_side) * avg(when(is_side, orders)) ** 2,
        )
        for side, is_side in sides
    ]
    return (
        buyers.withColumn("ratio", buyers.agg(struct(*ratios)).scalar())
        .agg(*ratios, sqrt(variances[0] + variances[1]).alias("std_error"))
        .select(
            from_cents("target").alias("ratio_target"),
            from_cents("control").alias("ratio_control"),
            from_cents(col("target") - col("control")).alias("diff"),
            from_cents("std_error").alias("std_error"),
        )
        .withColumn("z_stat", try_divide("diff", "std_error"))
    )


def rank_test(history: DataFrame, design: ExperimentDesign) -> DataFrame:
    """Run a Mann-Whitney U test on spend and return one row: ``n_target, n_control, u_stat, win_share, z_stat``.

    U is computed from cumulative counts to avoid a cross join: each target member outranks the control
    members with lower spend and ties with those with equal spend. The variance is corrected for ties,
    since non-buyers form one very large tied group.
    """
    spend_counts = history.groupBy("cents").agg(
        *[count_if(is_side).alias(side) for side, is_side in design.sides().items()]
    )
    ranked = with_running_sum(
        materialize(spend_counts), "control_so_far", col("control"), col("cents")
    )
    totals = ranked.selectExpr(
        "coalesce(sum(target), 0) AS n_target",
        "coalesce(sum(control), 0) AS n_control",
        "coalesce(sum(target * (control_so_far - control / 2)), 0) AS u_stat",
        "double(sum(target)) * sum(control) AS pairs",
        "double(sum(target + control)) AS n",
        "IF(count(*) > 1, sum(pow(target + control, 3) - target - control), NULL) AS ties",
    )
    return totals.selectExpr(
        "n_target",
        "n_control",
        "u_stat",
        "try_divide(u_stat, pairs) AS win_share",
        "try_divide(u_stat - pairs / 2, sqrt(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1))))) AS z_stat",
    )


def segment_lift_tests(
    buyers: DataFrame, design: ExperimentDesign, segment: str = "district"
) -> DataFrame:
    """Run Welch's t-test on buyer spend in each non-null segment with a positive standard error.

    ``buyers`` must be aggregated by that segment. Thousands of tests will produce some small p-values
    by chance, so the result includes ``q_value``, the false discovery rate at that threshold.
    """
    comparison = compare_means(
        buyers.filter(isnotnull(segment)), from_cents(), design, [segment]
    )
    tests = with_welch_test(comparison.filter("std_error > 0"))
    return with_q_values(
        tests.select(segment, "n_target", "n_control", "diff", "t_stat", "p_value")
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows."""
    tests = materialize(tests)
    # Scale the p-values to spread them across the logarithmic buckets used for running totals.
    sort_key = col("p_value") * 1e12
    ranked = materialize(with_running_sum(tests, "_rank", lit(1), sort_key))
    adjusted = col("p_value") * tests.select(count("*")).scalar() / col("_rank")
    return with_running_min(
        ranked.withColumn("_adjusted", adjusted), "q_value", col("_adjusted"), -sort_key
    ).select(*tests.columns, "q_value")


def aa_split_test(
    buyers: DataFrame, design: ExperimentDesign, splits: int = 200
) -> DataFrame:
    """Run the repeat-rate test on ``splits`` random A/A splits of the control arm, returning one row per split.

    Both halves got the same treatment, so about 5% of rows should be false positives (``false_alarm``).
    Each buyer is hashed once per split within a task, and only the per-split counts are then shuffled.
    """
    spark = buyers.sparkSession
    control = buyers.filter(design.sides()["control"]).select(
        "customer_id", is_repeat().alias("repeats")
    )
    counts = (
        # Hashing makes this stage CPU-bound, so prevent Spark from coalescing its partitions by size.
        control.repartition(get_parallelism(spark), "customer_id")
        .withColumn("split_no", explode(sequence(lit(1), lit(splits))))
        .withColumn("in_a", seeded_hash("customer_id", col("split_no")) < "8")
        .groupBy("split_no")
        .agg(
            expr("count_if(in_a) AS n_a"),
            expr("count_if(NOT in_a) AS n_b"),
            expr("count_if(repeats AND in_a) AS repeat_a"),
            expr("count_if(repeats AND NOT in_a) AS repeat_b"),
        )
    )
    return (
        spark.range(1, splits + 1, numPartitions=1)
        .select(col("id").cast("int").alias("split_no"))
        .join(broadcast(counts), "split_no", "left")
        .fillna(0)
        .withColumn(
            "z_stat", pooled_z(*map(col, ["repeat_a", "n_a", "repeat_b", "n_b"]))
        )
        .withColumn("false_alarm", coalesce(F.abs("z_stat") > Z_95, lit(False)))
    )
