"""A data quality audit of every delivered file, to be reviewed before running the study."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    lit,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ablens.functions.text import is_not_blank
from ablens.jobs.publication import Publication
from ablens.sources import schemas
from ablens.sources.archives import NO_CSV_REASON, extract_csv_chunks, read_archives
from ablens.sources.csv_files import field_count, header_status
from ablens.sources.json_lines import is_object
from ablens.sources.text_files import read_lines_with_position


def audit_delivery(
    spark: SparkSession,
    *,
    orders: str,
    consumers: str,
    restaurants: str,
    assignments: str,
    folder: str
) -> DataFrame:
    """Write and return ``source, path, status, header, records, bad_records``, overwriting any previous report.

    Each file under the four paths gets a row, including hidden and empty files. ``records`` counts
    non-blank lines excluding the header, and ``bad_records`` counts those that are not a single JSON
    object or whose field count differs from the header's.
    """

    def build_report() -> DataFrame:
        audits = {
            "orders": audit_json_files(spark, orders),
            "consumers": audit_csv_files(spark, consumers, schemas.CONSUMER_SCHEMA),
            "restaurants": audit_csv_files(
                spark, restaurants, schemas.RESTAURANT_SCHEMA
            ),
            "assignments": audit_archives(
                read_archives(spark, assignments), schemas.ASSIGNMENT_SCHEMA
            ),
        }
        labeled_audits = [
            audit.select(lit(source).alias("source"), "*")
            for source, audit in audits.items()
        ]
        return reduce(DataFrame.unionByName, labeled_audits)

    return Publication(spark, folder).table("files", build_report)


def audit_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Audit JSON Lines files. They have no header, so their status is always ``ok``."""
    is_record = is_not_blank(col("line_text"))
    return (
        read_lines_with_position(spark, path)
        .groupBy("path")
        .agg(
            lit("ok").alias("status"),
            lit(None).cast("string").alias("header"),
            count_if(is_record).alias("records"),
            count_if(is_record & ~is_object(col("line_text"))).alias("bad_records"),
        )
    )


def audit_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Audit CSV files. Each file's status is the ``header_status`` of its first line."""
    line = col("line_text")
    line_counts = (
        read_lines_with_position(spark, path)
        .groupBy("path", field_count(line).alias("fields"))
        .agg(
            count_if(is_not_blank(line)).alias("lines"),
            F.min(struct("place", line)).alias("first"),
        )
    )
    first_line = F.min("first").over(Window.partitionBy("path"))
    has_header = (col("first") == first_line) & is_not_blank(col("first.line_text"))
    line_counts = line_counts.withColumns(
        {
            "header": first_line["line_text"],
            "lines": col("lines") - has_header.cast("int"),
        }
    )
    return _aggregate_per_file(line_counts, header_status(col("header"), schema))


def audit_archives(archives: DataFrame, schema: StructType) -> DataFrame:
    """Audit the CSV file in each archive. Invalid archives get the status ``unreadable`` or ``no_csv``."""
    line, reason = col("line_text"), col("reason")
    line_counts = (
        extract_csv_chunks(archives)
        .withColumn("line_text", explode_outer(split("chunk", "\n")))
        .groupBy(
            col("archive_name").alias("path"),
            "reason",
            "header",
            field_count(line).alias("fields"),
        )
        .agg(count_if(is_not_blank(line)).alias("lines"))
    )
    error_status = when(reason == NO_CSV_REASON, "no_csv").when(
        reason.isNotNull(), "unreadable"
    )
    return _aggregate_per_file(
        line_counts, error_status.otherwise(header_status(col("header"), schema))
    )


def _aggregate_per_file(line_counts: DataFrame, status: Column) -> DataFrame:
    """Roll up line counts grouped by field count into total and bad record counts per file."""
    is_malformed = col("fields") != field_count(col("header"))
    return line_counts.groupBy("path", status.alias("status"), "header").agg(
        zeroifnull(F.sum("lines")).alias("records"),
        zeroifnull(F.sum(when(is_malformed, col("lines")))).alias("bad_records"),
    )
