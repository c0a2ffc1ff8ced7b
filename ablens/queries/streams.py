"""Streaming queries over the source tables. Each processes all available files and then stops.

When rerun with the same ``output``, a query reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ablens.plans.scratch import resolve_output_dir
from ablens.queries.tables import Tables
from ablens.streaming.bursts import OrderBursts
from ablens.streaming.records import OrderIngest, UniqueOrders
from ablens.streaming.totals import DailyArmKpis, PlatformWindows, UserRollup


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each JSON line exactly once, as either a parsed order or a quarantined line."""
    source = Tables(spark, data_dir).feed("order_json_lines")
    ingested = OrderIngest(
        source, resolve_output_dir(spark, output, "order_ingest")
    ).catch_up()
    return ingested.selectExpr(
        "line_id",
        "status",
        "order_id",
        "customer_id",
        "ordered_at",
        "order_total_amount AS amount",
    )


def stream_unique_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate order records, even when the source resends them days apart."""
    source = Tables(spark, data_dir).feed("food_orders")
    return UniqueOrders(
        source, resolve_output_dir(spark, output, "unique_orders")
    ).catch_up()


def stream_daily_arm_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily revenue, orders and revenue per order for each arm."""
    return _run_stream_with_members(
        DailyArmKpis,
        Tables(spark, data_dir),
        resolve_output_dir(spark, output, "daily_arm_kpis"),
    )


def stream_platform_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate buyers, orders and revenue per platform and arm in three-hour windows, to detect outages."""
    return _run_stream_with_members(
        PlatformWindows,
        Tables(spark, data_dir),
        resolve_output_dir(spark, output, "platform_windows"),
    )


def stream_user_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's order count, spend, repeat flag and order cadence."""
    return _run_stream_with_members(
        UserRollup,
        Tables(spark, data_dir),
        resolve_output_dir(spark, output, "user_rollup"),
    )


def stream_order_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of consecutive orders at most 30 minutes apart, which inflate the repeat rate."""
    return _run_stream_with_members(
        OrderBursts,
        Tables(spark, data_dir),
        resolve_output_dir(spark, output, "order_bursts"),
    )


def _run_stream_with_members(job: type, tables: Tables, folder: str) -> DataFrame:
    return job(tables.feed("food_orders"), tables.members(), folder).catch_up()
