"""End-to-end coupon study pipeline, from the four raw exports to the report tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, grouping, when

from ablens.functions.measures import order_totals
from ablens.functions.times import period_start
from ablens.jobs.delivery_audit import audit_csv_files
from ablens.jobs.fact_table import BalancedFacts, build_fact_table
from ablens.jobs.intake import ingest_assignments, read_assignments
from ablens.jobs.publication import Publication, run_concurrently
from ablens.operators import kpis, profiling, segments, temporal
from ablens.operators.buyers import customer_totals, merge_buyer_totals
from ablens.operators.cohorts import DEFAULT_SEED, active_users
from ablens.operators.orders import standardize_orders
from ablens.sources import schemas
from ablens.sources.archives import read_archives
from ablens.sources.csv_files import read_csv
from ablens.sources.json_lines import infer_fields
from ablens.sources.order_export import parse_order_lines, split_by_status
from ablens.sources.text_files import read_lines

_BAND_WIDTH = 100


@dataclass(frozen=True)
class StudyInputs:
    """Input paths of the exports. Each is a file, a directory or a glob."""

    orders: str
    assignments: str
    consumers: str
    restaurants: str


def run_study(
    spark: SparkSession,
    inputs: StudyInputs,
    output_dir: str,
    *,
    edition: str | None = None,
    seed: int = DEFAULT_SEED,
    zone: str = "UTC",
) -> dict[str, DataFrame]:
    """Load the exports, balance the arms and write every report under ``output_dir``.

    Returns the reports keyed by directory name; ``headline`` is the primary comparison.
    ``order_fields`` lists every key in the export, including those the study does not use, and
    ``register_files`` flags files with unexpected headers. The stored orders are scanned once and
    the fact table four times. To resume an interrupted run, pass the same ``edition`` again.
    """
    output = Publication(spark, output_dir, edition)
    orders, assignments = _load_exports(spark, inputs, output)
    orders = standardize_orders(orders.drop("line_text", "unfit_basket"), zone)
    balanced = build_fact_table(orders, assignments, output, seed)
    facts = balanced.facts
    reports = output.tables(
        {
            "platform_buyers": partial(customer_totals, facts, ["arm", "platform"]),
            "slices": partial(_aggregate_slices, facts),
            "null_profile": partial(profiling.null_profile, facts),
            "amount_summary": partial(profiling.numeric_summary, facts),
            "order_fields": lambda: infer_fields(read_lines(spark, inputs.orders)),
            "register_files": partial(_audit_register_files, spark, inputs),
        }
    )
    platform_buyers = reports.pop("platform_buyers")
    slices = reports.pop("slices")
    districts, periods, bands = (
        slices.filter(col("slice") == name) for name in ("district", "period", "band")
    )
    buyers, districts = merge_buyer_totals(
        platform_buyers
    ), segments.compute_dimension_kpis(districts)
    return reports | output.tables(
        {
            "headline": partial(_build_headline_report, balanced, buyers),
            "active_users": partial(active_users, buyers, balanced.sample),
            "arm_scorecard": partial(kpis.arm_scorecard, buyers),
            "arm_shares": partial(kpis.arm_shares, buyers),
            "weekend_split": partial(kpis.weekday_weekend_split, buyers),
            "platform_kpis": partial(segments.buyer_segment_kpis, platform_buyers),
            "amount_bands": partial(
                profiling.value_bands,
                bands,
                "band_start",
                _BAND_WIDTH,
                weight="row_count",
            ),
            "amount_by_weekday": partial(temporal.amount_by_weekday, periods),
            "amount_by_hour_band": partial(temporal.amount_by_hour_band, periods),
            "daily_order_value": partial(temporal.daily_order_value, periods),
            "daily_arm_kpis": partial(temporal.daily_order_value, periods, ["arm"]),
            "district_kpis": lambda: districts,
            "top_districts_by_ticket": partial(
                segments.top_k, districts, "revenue_per_order"
            ),
            "top_districts_by_orders": partial(segments.top_k, districts, "orders"),
        }
    )


def _aggregate_slices(facts: DataFrame) -> DataFrame:
    """Aggregate by district, by arm and three-hour period, and by amount band; ``slice`` names the grouping set."""
    binned = facts.withColumns(
        {
            "ordered_at": period_start("ordered_at"),
            "band_start": profiling.bin_start("amount", _BAND_WIDTH),
        }
    )
    label = (
        when(grouping("district") == 0, "district")
        .when(grouping("arm") == 0, "period")
        .otherwise("band")
    )
    grouping_sets = [["district"], ["arm", "ordered_at"], ["band_start"]]
    return binned.groupingSets(grouping_sets, *sum(grouping_sets, [])).agg(
        label.alias("slice"), *order_totals(), count("*").alias("row_count")
    )


def _audit_register_files(spark: SparkSession, inputs: StudyInputs) -> DataFrame:
    consumer_audit = audit_csv_files(spark, inputs.consumers, schemas.CONSUMER_SCHEMA)
    return consumer_audit.union(
        audit_csv_files(spark, inputs.restaurants, schemas.RESTAURANT_SCHEMA)
    )


def _load_exports(
    spark: SparkSession, inputs: StudyInputs, output: Publication
) -> tuple[DataFrame, DataFrame]:
    """Ingest all four exports and return orders and assignments; consumers and restaurants affect no metric."""

    def read_orders() -> DataFrame:
        return parse_order_lines(read_lines(spark, inputs.orders), require_basket=False)

    def write_assignments(path: str) -> None:
        ingest_assignments(read_archives(spark, inputs.assignments), path)

    read_consumers = partial(read_csv, spark, inputs.consumers, schemas.CONSUMER_SCHEMA)
    read_restaurants = partial(
        read_csv, spark, inputs.restaurants, schemas.RESTAURANT_SCHEMA
    )
    loaded = run_concurrently(
        spark,
        {
            "orders": partial(
                output.table, "orders", read_orders, partition_by="status"
            ),
            "assignments": partial(output.step, "assignments", write_assignments),
            "consumers": partial(output.table, "consumers", read_consumers),
            "restaurants": partial(output.table, "restaurants", read_restaurants),
        },
    )
    return (
        split_by_status(loaded["orders"]).orders,
        read_assignments(spark, loaded["assignments"]).rows,
    )


def _build_headline_report(balanced: BalancedFacts, buyers: DataFrame) -> DataFrame:
    """Return ``arm, assigned, sampled, users, orders, revenue, revenue_per_order``, including arms with no orders."""
    sampled = balanced.sample.groupBy("arm").agg(count("*").alias("sampled"))
    assigned = balanced.arm_sizes.select("arm", col("users").alias("assigned"))
    return (
        assigned.join(sampled, "arm")
        .join(kpis.arm_kpis(buyers), "arm", "left")
        .fillna(0, ["users", "orders"])
    )
