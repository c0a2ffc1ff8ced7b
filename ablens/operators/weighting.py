"""Weighting that balances covariates across arms without dropping members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ablens.plans.joins import lookup_join
from ablens.plans.scratch import store

# Checkpoint the cells after this many rescaling steps to keep plans short and limit recomputation on failure.
_STEPS_PER_JOB = 8


def rake_weights(
    members: DataFrame, margins: Sequence[str], num_iterations: int = 20
) -> DataFrame:
    """Add a ``weight`` that matches each arm to the population distribution of every margin column.

    Uses iterative proportional fitting: each iteration rescales an arm's weights to each margin in turn.
    Null is treated as a category, and categories missing from an arm are skipped. Members with the same
    arm and margin values form a cell with one weight, so the iterations run on cells only, using windows
    partitioned by arm and category.
    """
    keys = ["arm", *margins]
    size = col("size")
    weight = col("weight")
    members = store(members, "members")
    counts = store(members.groupBy(*keys).agg(count("*").alias("size")), "cells")
    arm_shares = counts.groupBy("arm").agg(F.sum(size).alias("arm_size"))
    arm_shares = arm_shares.select(
        "arm",
        (col("arm_size") / counts.select(F.sum(size)).scalar()).alias("arm_share"),
    )
    targets = {
        f"wanted_{name}": col("arm_share") * F.sum(size).over(Window.partitionBy(name))
        for name in margins
    }
    cells = lookup_join(counts, arm_shares, ["arm"], match_nulls=True).withColumns(
        {**targets, "weight": lit(1.0)}
    )

    steps = list(margins) * num_iterations
    for batch_start in range(0, len(steps), _STEPS_PER_JOB):
        for margin in steps[batch_start : batch_start + _STEPS_PER_JOB]:
            weighted_total = F.sum(size * weight).over(
                Window.partitionBy("arm", margin)
            )
            cells = cells.withColumn(
                "weight", weight * col(f"wanted_{margin}") / weighted_total
            )
        cells = store(cells, "cells")
    return lookup_join(members, cells.select(*keys, "weight"), keys, match_nulls=True)
