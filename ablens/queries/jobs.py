"""Ingestion, validation, storage and publishing jobs. Each job returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from ablens.jobs import chart_tables, cleaning, intake, next_campaign, register_history
from ablens.jobs.daily_refresh import DailyKpiTable
from ablens.jobs.fact_table import build_fact_table
from ablens.jobs.order_store import OrderStore
from ablens.jobs.publication import Publication
from ablens.operators.cohorts import active_users, attach_arm
from ablens.plans.scratch import resolve_output_dir
from ablens.queries.tables import Tables
from ablens.sources.csv_files import export_csv
from ablens.sources.json_lines import infer_fields


def order_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and completeness of each field in the JSON order export to detect schema drift."""
    return infer_fields(Tables(spark, data_dir).read("order_json_lines"))


def ingest_assignment_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract assignments from tar.gz archives and write them as CSV, along with a list of invalid archives."""
    archives = Tables(spark, data_dir).read("assignment_archives")
    return intake.ingest_assignments(
        archives, resolve_output_dir(spark, output, "assignments")
    ).rows


def validate_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and store all order records, returning quarantined records with their rejection reasons."""
    tables = Tables(spark, data_dir)
    validated = intake.validate_orders(
        tables.read("food_orders"),
        tables.members(),
        tables.read("restaurants"),
        resolve_output_dir(spark, output, "validated_orders"),
    )
    validated_cols = [
        "order_id",
        "customer_id",
        "merchant_id",
        "order_created_at",
        "order_total_amount",
    ]
    return validated.quarantine.select(*validated_cols, "reasons")


def balanced_order_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the study's fact table of orders from equal-sized arms, tagged with their arm."""
    tables = Tables(spark, data_dir)
    key_cols = ["order_id", "customer_id"]
    detail_cols = ["merchant_id", "ordered_at", "amount", "platform", "district"]
    publication = Publication(spark, resolve_output_dir(spark, output, "fact_table"))
    balanced = build_fact_table(
        tables.orders().select(*key_cols, *detail_cols),
        tables.assignments(),
        publication,
    )
    publication.table(
        "active_users", lambda: active_users(balanced.facts, balanced.sample)
    )
    return balanced.facts.select(*key_cols, "arm", *detail_cols)


def publish_study_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    edition: str | None = None,
) -> DataFrame:
    """Publish the study's chart tables from one balanced sample. Reusing an edition resumes that run."""
    tables = Tables(spark, data_dir)
    publication = Publication(
        spark, resolve_output_dir(spark, output, "reports"), edition
    )
    chart_tables.publish_reports(tables.orders(), tables.members(), publication)
    return chart_tables.read_reports(spark, publication.folder)


def export_orders_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export orders with their arm as CSV for downstream tools, preserving special characters."""
    tables = Tables(spark, data_dir)
    detail_cols = [
        "order_created_at",
        "order_total_amount",
        "origin_platform",
        "delivery_address_district",
    ]
    orders_with_arm = attach_arm(tables.read("food_orders"), tables.members())
    export_df = orders_with_arm.select("order_id", "customer_id", "arm", *detail_cols)
    return export_csv(export_df, resolve_output_dir(spark, output, "orders_csv"))


def upsert_order_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the JSON batch into the stored order table and return each order with its merge outcome."""
    tables = Tables(spark, data_dir)
    store = OrderStore(spark, resolve_output_dir(spark, output, "order_store"))
    store.receive(tables.read("food_orders"))
    store.merge(1, tables.read("order_json_lines"))
    return store.read().selectExpr(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_total_amount AS amount",
        "outcome",
    )


def refresh_daily_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally refresh daily orders and revenue per arm, handling late-arriving and corrected records."""
    tables = Tables(spark, data_dir)
    kpi_table = DailyKpiTable(spark, resolve_output_dir(spark, output, "daily_kpis"))
    kpi_table.catch_up(tables.read("food_orders"), tables.members(), batches)
    return kpi_table.read()


def cleaned_coupon_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate orders, invalid values, anomalous accounts and outliers, comparing arms at each step."""
    tables = Tables(spark, data_dir)
    publication = Publication(spark, resolve_output_dir(spark, output, "cleaned_study"))
    return cleaning.clean_study(
        tables.read("food_orders"), tables.members(), publication
    )


def next_campaign_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign the next experiment's arms using matched pairs of linked-account clusters."""
    tables = Tables(spark, data_dir)
    publication = Publication(spark, resolve_output_dir(spark, output, "next_campaign"))
    return next_campaign.publish_assignment(
        tables.read("consumers"), tables.read("food_orders"), publication
    )


def consumer_register_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming files into the customer table and return the full version history of each profile."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "register")
    return register_history.merge_register(
        tables.read("consumers"), tables.read("consumer_csv_lines"), output_dir
    ).history
