"""Distributed bootstrap that resamples counts instead of replicating rows.

Resampling an arm's members with replacement is one multinomial draw over its distinct spend values.
The draw has two stages: allocate draws to blocks of values, then sample the values within each
block in parallel. This is exactly equivalent to the classical bootstrap, but its cost scales with
the number of distinct values rather than the number of members.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    stddev_samp,
    when,
    xxhash64,
)

from ablens.functions.measures import from_cents
from ablens.inference.design import ExperimentDesign
from ablens.plans.ranks import value_counts
from ablens.plans.sizes import get_parallelism

# Tasks per arm. Independent of cluster size, so that the same seed gives the same interval on any cluster.
BLOCKS = 32

# Maximum number of draw counts that a task holds in memory at once.
_MAX_CELLS_IN_MEMORY = 4_000_000


def bootstrap_lift(
    history: DataFrame,
    design: ExperimentDesign,
    resamples: int = 1000,
    seed: int = 25,
    block_count: int = BLOCKS,
) -> DataFrame:
    """Return one row with the ``diff`` in mean spend and its bootstrap ``std_error, ci_low, ci_high`` (95%)."""
    means = resampled_means(history, "cents", resamples, seed, block_count)
    target_mean, control_mean = (
        F.max(when(in_arm, col("mean"))) for in_arm in design.sides().values()
    )
    diffs = means.groupBy("resample").agg(
        from_cents(target_mean - control_mean).alias("diff")
    )
    resample, diff = col("resample"), col("diff")
    # There is one difference per resample. Sort them to make the floating-point aggregation deterministic.
    sorted_diffs = diffs.agg(
        F.max(when(resample == 0, diff)).alias("diff"),
        sort_array(collect_list(when(resample > 0, diff))).alias("redrawn"),
    )
    return sorted_diffs.withColumn("redrawn", explode("redrawn")).agg(
        F.max(diff).alias("diff"),
        stddev_samp("redrawn").alias("std_error"),
        percentile("redrawn", 0.025).alias("ci_low"),
        percentile("redrawn", 0.975).alias("ci_high"),
    )


def resampled_means(
    members: DataFrame,
    value_col: str,
    resamples: int,
    seed: int,
    block_count: int = BLOCKS,
) -> DataFrame:
    """Bootstrap an integer column and return ``arm, resample, mean``. Resample 0 is the observed data."""

    def allocate_draws(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        sizes = blocks["size"].to_numpy()
        rng = np.random.default_rng(
            [seed, block_count, *blocks["arm"].iloc[0].encode()]
        )
        draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)
        return blocks[["arm", "block"]].assign(draws=list(draws.T))

    def resample_block(
        key: tuple, counts: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        arm, block = key
        counts = counts.sort_values("value")
        values = counts["value"].to_numpy()
        weights = counts["weight"].to_numpy()
        rng = np.random.default_rng([seed, block, *arm.encode()])
        chunks = np.array_split(
            allocation["draws"].iloc[0],
            resamples * len(values) // _MAX_CELLS_IN_MEMORY + 1,
        )
        totals = [
            rng.multinomial(chunk, weights / weights.sum()) @ values for chunk in chunks
        ]
        return pd.DataFrame(
            {
                "arm": [arm],
                "size": [weights.sum()],
                "totals": [np.concatenate([[weights @ values], *totals])],
            }
        )

    counts = value_counts(members, value_col, ["arm"]).withColumn(
        "block", pmod(xxhash64("value"), lit(block_count))
    )
    blocks = counts.repartition(
        get_parallelism(members.sparkSession), "arm", "block"
    ).groupBy("arm", "block")
    allocations = (
        blocks.agg(F.sum("weight").alias("size"))
        .groupBy("arm")
        .applyInPandas(allocate_draws, "arm string, block long, draws array<long>")
    )
    return (
        blocks.cogroup(allocations.groupBy("arm", "block"))
        .applyInPandas(resample_block, "arm string, size long, totals array<long>")
        .select("arm", "size", posexplode("totals").alias("resample", "total"))
        .groupBy("arm", "resample")
        .agg((F.sum("total") / F.sum("size")).alias("mean"))
    )
