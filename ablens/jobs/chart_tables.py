"""Summary tables for the study's charts, built from one balanced sample in a single pass over the orders."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayname, grouping, lit, nullif, to_date

from ablens.functions.measures import avg_amount, order_totals, revenue, summed_totals
from ablens.functions.text import range_label
from ablens.functions.times import hour_band_start
from ablens.jobs.publication import Publication, read_published
from ablens.operators.cohorts import DEFAULT_SEED, attach_arm, balance_arms
from ablens.operators.orders import replace_order_id_with_flag

REPORTS = ("arm", "platform_arm", "day_arm", "day", "weekday", "hour_band", "district")

_BAND_HOURS = 3


def publish_reports(
    orders: DataFrame, members: DataFrame, output: Publication, seed: int = DEFAULT_SEED
) -> None:
    """Write each of ``REPORTS`` as a table of ``item, arm, orders, revenue, avg_amount``.

    Reports whose name ends in ``arm`` are grouped by arm; the others aggregate across arms and leave ``arm`` null.
    """
    sample = output.table("sample", lambda: balance_arms(members, seed))
    totals = output.table(
        "totals",
        lambda: _aggregate_base_totals(
            attach_arm(replace_order_id_with_flag(orders), sample)
        ),
    )
    output.tables({name: partial(_build_report, totals, name) for name in REPORTS})


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Union all published reports, labeled by a ``report`` column. Raises if any is incomplete."""
    tables = [
        read_published(spark, folder, name).select(lit(name).alias("report"), "*")
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, tables)


def _aggregate_base_totals(facts: DataFrame) -> DataFrame:
    """Totals per district, and per arm, platform, day and hour band: every report is a sum of these."""
    dimensions = ["arm", "platform", "order_date", "band_start"]
    return (
        facts.withColumns(
            {
                "order_date": to_date("ordered_at"),
                "band_start": hour_band_start("ordered_at", _BAND_HOURS),
            }
        )
        .groupingSets([["district"], dimensions], "district", *dimensions)
        .agg((grouping("district") == 0).alias("by_district"), *order_totals())
    )


def _build_report(totals: DataFrame, name: str) -> DataFrame:
    arm = col("arm") if name.endswith("arm") else lit(None)
    return (
        totals.filter(col("by_district") == (name == "district"))
        .groupBy(
            _item_column(name.removesuffix("_arm")).cast("string").alias("item"),
            arm.cast("string").alias("arm"),
        )
        .agg(*summed_totals())
        .select("item", "arm", "orders", revenue(), avg_amount())
    )


def _item_column(dimension: str) -> Column:
    match dimension:
        case "arm":
            return lit(None)
        case "day":
            return col("order_date")
        case "weekday":
            return dayname("order_date")
        case "hour_band":
            return nullif(range_label(col("band_start"), _BAND_HOURS), lit(""))
        case column:
            return col(column)
