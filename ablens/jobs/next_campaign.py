"""Assign arms for the next experiment, randomizing by account group so coupons cannot leak between arms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from ablens.functions.hashing import seeded_hash
from ablens.jobs.publication import Publication
from ablens.operators.cohorts import DEFAULT_SEED
from ablens.operators.households import find_account_groups
from ablens.plans.joins import lookup_join
from ablens.plans.ranks import with_row_number
from ablens.plans.scratch import store
from ablens.sources.csv_files import write_csv


def draw_paired_arms(
    consumers: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``customer_id, group_id, past_orders, pair_no, arm`` for every registered customer.

    Uses matched-pair randomization to balance the arms at baseline. Groups of linked accounts are sorted
    by size and past orders, and adjacent groups are paired. A seeded hash assigns one group in each pair
    to ``target``; an unpaired group is assigned to ``control``.
    """
    order_counts = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("past_orders")
    )
    customers = store(
        find_account_groups(consumers)
        .join(order_counts, "customer_id", "left")
        .fillna(0),
        "customers",
    )
    groups = customers.groupBy("group_id").agg(
        count("*").alias("size"), F.sum("past_orders").alias("orders")
    )

    pair_window = Window.partitionBy("pair_no")
    group_hash = seeded_hash("group_id", lit(f"arm:{seed}"))
    group_arms = (
        with_row_number(
            groups, "place", [desc("size"), desc("orders"), col("group_id")]
        )
        .selectExpr("group_id", "(place + 1) div 2 AS pair_no")
        .withColumn(
            "arm",
            when(group_hash < F.max(group_hash).over(pair_window), "target").otherwise(
                "control"
            ),
        )
    )
    assignments = lookup_join(customers, store(group_arms, "drawn"), ["group_id"])
    return assignments.select(
        "customer_id", "group_id", "past_orders", "pair_no", "arm"
    )


def publish_assignment(
    consumers: DataFrame,
    orders: DataFrame,
    output: Publication,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the ``draw`` table, the ``assignments`` CSV folder for the coupon system, and per-arm ``balance`` totals."""
    assignments = output.table(
        "draw", lambda: draw_paired_arms(consumers, orders, seed)
    )
    output.step(
        "assignments",
        lambda path: write_csv(
            assignments.selectExpr("customer_id", "arm AS is_target"), path
        ),
    )
    balance = assignments.groupBy("arm").agg(
        count_if(col("customer_id") == col("group_id")).alias("groups"),
        count("*").alias("customers"),
        F.sum("past_orders").alias("past_orders"),
    )
    output.table("balance", lambda: balance)
    return assignments
