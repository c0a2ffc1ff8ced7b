"""Ingest assignment archives and order records, quarantining invalid input."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ablens.jobs.publication import Publication, read_published, run_concurrently
from ablens.operators.quality import OrderValidator
from ablens.sources.archives import ArchiveContents, unpack_csv
from ablens.sources.csv_files import read_written_csv, write_csv
from ablens.sources.schemas import ASSIGNMENT_SCHEMA

log = logging.getLogger(__name__)


class ValidatedOrders(NamedTuple):
    """Records that passed every check, and quarantined records with their failure ``reasons``."""

    passed: DataFrame
    quarantine: DataFrame


def ingest_assignments(archives: DataFrame, folder: str) -> ArchiveContents:
    """Unpack archives into the CSV folders ``rows``, ``unusable`` and ``misheaded``, overwriting previous output."""
    contents = unpack_csv(archives, ASSIGNMENT_SCHEMA)
    tables = contents._replace(
        rows=contents.rows.withColumnRenamed("is_target", "arm")
    )._asdict()
    write_jobs = {
        name: partial(write_csv, table, f"{folder}/{name}")
        for name, table in tables.items()
    }
    run_concurrently(archives.sparkSession, write_jobs)
    log.info(
        "Archives that need a look are named in %s/unusable and %s/misheaded",
        folder,
        folder,
    )
    return read_assignments(archives.sparkSession, folder)


def read_assignments(spark: SparkSession, folder: str) -> ArchiveContents:
    """Read the output of ``ingest_assignments``."""
    return ArchiveContents(
        rows=read_written_csv(
            spark,
            f"{folder}/rows",
            "archive_name string, customer_id string, arm string",
        ),
        unusable=read_written_csv(
            spark, f"{folder}/unusable", "archive_name string, reason string"
        ),
        misheaded=read_written_csv(
            spark, f"{folder}/misheaded", "archive_name string, reason string"
        ),
    )


def validate_orders(
    records: DataFrame, members: DataFrame, restaurants: DataFrame, folder: str
) -> ValidatedOrders:
    """Validate every record and write it to ``folder``, overwriting previous output. Scans the records twice.

    The first pass counts their keys. The second writes the ``screened`` table, marking each record
    ``passed`` or ``suspect``. Only suspect records go through the joins and into the ``examined`` table.
    """
    output = Publication(records.sparkSession, folder)
    validator = OrderValidator(records, members, restaurants)
    initial_status = when(validator.is_suspect(), "suspect").otherwise("passed")
    screened = output.table(
        "screened",
        lambda: records.withColumn("status", initial_status),
        partition_by="status",
    )
    examined = validator.with_reasons(
        screened.filter("status = 'suspect'").drop("status")
    )
    final_status = when(col("reasons") == "", "passed").otherwise("quarantined")
    output.table(
        "examined",
        lambda: examined.withColumn("status", final_status),
        partition_by="status",
    )
    return read_validated(records.sparkSession, folder)


def read_validated(spark: SparkSession, folder: str) -> ValidatedOrders:
    """Read the output of ``validate_orders``. Raises if that job did not complete."""
    screened, examined = (
        read_published(spark, folder, name) for name in ("screened", "examined")
    )
    return ValidatedOrders(
        passed=screened.unionByName(examined.drop("reasons"))
        .filter("status = 'passed'")
        .drop("status"),
        quarantine=examined.filter("status = 'quarantined'").drop("status"),
    )
