"""KPIs by platform, district and restaurant. Nulls form their own segment, and strings are matched exactly."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from ablens.functions.measures import (
    avg_amount,
    from_cents,
    order_totals,
    revenue,
    revenue_per_order,
    rounded_ratio,
    summed_totals,
    aggregate_totals,
)
from ablens.functions.text import normalize_text
from ablens.operators.buyers import aggregate_buyer_totals, customer_totals, is_repeat
from ablens.operators.cohorts import with_arms
from ablens.operators.orders import replace_order_id_with_flag
from ablens.operators.registers import build_restaurant_profiles
from ablens.plans.joins import lookup_join
from ablens.plans.scratch import store


def compute_segment_kpis(
    orders: DataFrame, members: DataFrame, segments: Sequence[str] = ("platform",)
) -> DataFrame:
    """Return ``segments, arm, users, orders, orders_per_user, revenue, avg_amount`` per segment and arm.

    A customer counts as a user in every segment in which they ordered.
    """
    return buyer_segment_kpis(
        aggregate_buyer_totals(orders, members, segments), segments
    )


def buyer_segment_kpis(
    buyers: DataFrame, segments: Sequence[str] = ("platform",)
) -> DataFrame:
    """Compute segment KPIs from ``aggregate_buyer_totals`` output grouped by the same segments."""
    return (
        buyers.groupBy(*segments, "arm")
        .agg(count("*").alias("users"), *summed_totals())
        .select(
            *segments,
            "arm",
            "users",
            "orders",
            rounded_ratio("orders", "users").alias("orders_per_user"),
            revenue(),
            avg_amount(),
        )
    )


def compute_restaurant_segment_kpis(
    orders: DataFrame,
    members: DataFrame,
    restaurants: DataFrame,
    segments: Sequence[str] = ("cuisine", "price_range"),
) -> DataFrame:
    """Run ``compute_segment_kpis`` by restaurant attributes, which are null for unknown restaurants."""
    profiles = build_restaurant_profiles(restaurants, *segments)
    enriched_orders = lookup_join(
        replace_order_id_with_flag(orders), profiles, ["merchant_id"], "left"
    )
    return compute_segment_kpis(enriched_orders, members, segments)


def compute_dimension_kpis(facts: DataFrame, dimension: str = "district") -> DataFrame:
    """Return ``dimension, orders, revenue, revenue_per_order``, aggregated across all arms."""
    totals = facts.groupBy(dimension).agg(*aggregate_totals(facts))
    return totals.select(dimension, "orders", revenue(), revenue_per_order())


def top_k(kpis: DataFrame, by: str, key: str = "district", k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``, ranked in ``rank_no``. Break ties by ``key``, nulls last.

    Each task emits only its local top ``k``, so the ranking window processes at most ``k`` rows in total.
    """
    sort_order = [desc_nulls_last(by), asc_nulls_last(key)]
    top_rows = kpis.orderBy(*sort_order).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def find_top_restaurants(
    facts: DataFrame,
    restaurants: DataFrame,
    by: Sequence[str] = ("district", "arm"),
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` merchants by order count in each group, with their names. Break ties by id.

    Spark also applies the rank limit before the window's shuffle, so skewed districts stay cheap to rank.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("orders"), "merchant_id")
    return (
        facts.filter(isnotnull("merchant_id"))
        .groupBy(*by, "merchant_id")
        .agg(*order_totals())
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= k)
        .join(
            build_restaurant_profiles(restaurants, "restaurant_name"),
            "merchant_id",
            "left",
        )
        .select(*by, "rank_no", "merchant_id", "restaurant_name", "orders", revenue())
    )


def build_kpi_cube(
    orders: DataFrame,
    members: DataFrame,
    segments: Sequence[str] = ("platform", "district"),
) -> DataFrame:
    """Compute exact distinct buyers, orders and revenue for every grouping set of the arm and ``segments``.

    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a null value. A plain cube with
    a distinct count would shuffle each row once per grouping set; here rows are exploded and deduplicated
    within partitions. The last segment may have high cardinality: grouping sets that include it are
    partitioned by customer and value, and the rest use totals aggregated without it, so a customer with
    many distinct values does not cause skew.
    """
    *coarse_dims, finest_dim = segments
    keys = ["customer_id", *coarse_dims]
    totals = store(
        customer_totals(orders, segments).select(
            *keys, finest_dim, "orders", "amounts", "cents"
        ),
        "cells",
    )
    detail = _compute_subtotals(
        lookup_join(totals, members, ["customer_id"]),
        ["arm", *coarse_dims],
        [finest_dim],
    )
    rollup = _compute_subtotals(
        with_arms(totals.groupBy(*keys).agg(*summed_totals()), members),
        ["arm", *coarse_dims],
        [],
    )
    return detail.unionByName(rollup, allowMissingColumns=True)


def _compute_subtotals(
    totals: DataFrame, cube_dims: list[str], fixed_dims: list[str]
) -> DataFrame:
    """Aggregate by ``fixed_dims`` combined with each subset of ``cube_dims``."""
    subsets = [
        subset
        for size in range(len(cube_dims) + 1)
        for subset in combinations(cube_dims, size)
    ]
    subset_no = col("subset_no")
    dimensions = [*cube_dims, *fixed_dims]
    masked_dims = {
        name: when(
            subset_no.isin([i for i, subset in enumerate(subsets) if name in subset]),
            col(name),
        )
        for name in cube_dims
    }
    grouped_by = lit([",".join([*subset, *fixed_dims]) for subset in subsets])[
        subset_no
    ]
    return (
        totals.repartition("customer_id", *fixed_dims)
        .withColumn("subset_no", explode(sequence(lit(0), lit(len(subsets) - 1))))
        .withColumns(masked_dims)
        .groupBy("customer_id", "subset_no", *dimensions)
        .agg(*summed_totals())
        .groupBy("subset_no", *dimensions)
        .agg(count("*").alias("users"), *summed_totals())
        .select(
            grouped_by.alias("grouped_by"), *dimensions, "users", "orders", revenue()
        )
    )


def merge_spelling_variants(facts: DataFrame, dimension: str = "district") -> DataFrame:
    """Return ``dimension, spellings, orders, revenue``, merging values that differ in case, spaces or accents.

    Rows are aggregated by spelling first, so each spelling is normalized only once.
    """
    return (
        facts.groupBy(col(dimension).alias("spelling"))
        .agg(*order_totals())
        .withColumn(dimension, normalize_text(col("spelling")))
        .groupBy(dimension)
        .agg(count("spelling").alias("spellings"), *summed_totals())
        .select(dimension, "spellings", "orders", revenue())
    )


def compute_cohort_conversion(
    orders: DataFrame, members: DataFrame, cohort_column: str
) -> DataFrame:
    """Aggregate buyers, repeat buyers, orders and revenue by a cohort column of ``members`` and by arm.

    Members without orders are included in ``assigned``, the denominator of ``revenue_per_member``.
    """
    return (
        members.join(customer_totals(orders), "customer_id", "left")
        .groupBy(cohort_column, "arm")
        .agg(
            count("*").alias("assigned"),
            count("orders").alias("users"),
            count_if(is_repeat()).alias("repeat_users"),
            F.sum(zeroifnull("orders")).alias("orders"),
            from_cents(F.sum(zeroifnull("cents"))).alias("revenue"),
        )
        .withColumn("revenue_per_member", col("revenue") / col("assigned"))
    )
