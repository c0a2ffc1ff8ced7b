"""The study's fact table: the orders of a balanced sample of customers, tagged with their arm."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ablens.jobs.publication import Publication
from ablens.operators.cohorts import (
    DEFAULT_SEED,
    get_arm_members,
    arm_sizes,
    attach_arm,
    balance_arms,
)


class BalancedFacts(NamedTuple):
    """The output tables. Field names match their folder names."""

    arm_sizes: DataFrame
    sample: DataFrame
    facts: DataFrame


def build_fact_table(
    orders: DataFrame,
    assignments: DataFrame,
    output: Publication,
    seed: int = DEFAULT_SEED,
) -> BalancedFacts:
    """Write the balanced sample, its fact table and the customer count per arm before sampling.

    The sample is written first and read back, so all downstream steps use the same customers.
    """
    cohort_tables = output.tables(
        {
            "arm_sizes": lambda: arm_sizes(assignments),
            "sample": lambda: balance_arms(get_arm_members(assignments), seed),
        }
    )
    return BalancedFacts(
        **cohort_tables,
        facts=output.table("facts", lambda: attach_arm(orders, cohort_tables["sample"]))
    )
