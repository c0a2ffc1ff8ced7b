"""Customer profile history (SCD Type 2), so that each order can be joined to its matching profile version."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ablens.plans.scratch import store
from ablens.sources.batch_table import AppendOnlyTable
from ablens.sources.csv_files import parse_csv_by_header
from ablens.sources.schemas import CONSUMER_SCHEMA

TRACKED_COLUMNS = ("active", "home_city", "phone_key", "device_key")

# Compare each customer's rows in blocks of this many line ids to bound window partition size for skewed keys.
BLOCK_LINES = 1 << 16

_MIN_BLOCK_ID = -(1 << 63)


class MergedRegister(NamedTuple):
    """The stored output of ``build_profile_versions`` and the quarantined input lines with no customer id."""

    history: DataFrame
    quarantine: DataFrame


def merge_register(
    consumers: DataFrame, lines: DataFrame, output_dir: str
) -> MergedRegister:
    """Apply all delivered CSV ``lines``, parsing each file by its own header, and write the profile history.

    Each run appends a full snapshot of each table, which becomes visible only once it is complete. Until then
    readers see the previous snapshot, so an interrupted or repeated merge never loses or duplicates versions.
    """
    schema = StructType(
        [CONSUMER_SCHEMA[name] for name in ("customer_id", *TRACKED_COLUMNS)]
    )
    parsed = store(parse_csv_by_header(lines, schema), "delivered-customers")
    history, quarantine = (
        AppendOnlyTable(lines.sparkSession, f"{output_dir}/{name}")
        for name in MergedRegister._fields
    )
    return MergedRegister(
        quarantine=quarantine.append(
            parsed.filter(isnull("customer_id")).select(lines.columns)
        ),
        history=history.append(build_profile_versions(consumers, parsed)),
    )


def build_profile_versions(
    consumers: DataFrame, updates: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return ``customer_id, version_no``, the ``TRACKED_COLUMNS``, ``from_line`` and ``to_line`` per version.

    A registered customer's initial version has the minimum of each column and a null ``from_line``. Updates
    apply in ``line_id`` order and overwrite all values, including with nulls; a no-op update creates no
    version. The current version has a null ``to_line``.
    """
    initial_profiles = consumers.groupBy("customer_id").agg(
        *[F.min(name).alias(name) for name in TRACKED_COLUMNS]
    )
    profiles = (
        updates.select("customer_id", *TRACKED_COLUMNS, "line_id")
        .unionByName(initial_profiles, allowMissingColumns=True)
        .filter(isnotnull("customer_id"))
        .select("customer_id", "line_id", struct(*TRACKED_COLUMNS).alias("profile"))
        .withColumn(
            "block", coalesce(expr(f"line_id div {block_lines}"), lit(_MIN_BLOCK_ID))
        )
    )
    line_window = Window.partitionBy("customer_id", "block").orderBy("line_id")
    profiles = store(
        profiles.withColumn(
            "changes", col("profile") != lag("profile").over(line_window)
        ),
        "profiles",
    )

    block_window = Window.partitionBy("customer_id").orderBy("block")
    later_blocks = (
        Window.partitionBy("customer_id")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_version_count = col("changes") + col("first_opens").cast("int")
    block_stats = (
        profiles.groupBy("customer_id", "block")
        .agg(
            F.min(struct("line_id", "profile")).alias("first"),
            F.max(struct("line_id", "profile")).alias("last"),
            count_if("changes").alias("changes"),
            F.min(when(col("changes"), col("line_id"))).alias("first_change"),
        )
        .withColumn(
            "first_opens",
            ~equal_null("first.profile", lag("last.profile").over(block_window)),
        )
        .select(
            "customer_id",
            "block",
            "first_opens",
            (F.sum(new_version_count).over(block_window) - new_version_count).alias(
                "versions_before"
            ),
            F.min(expr("IF(first_opens, first.line_id, first_change)"))
            .over(later_blocks)
            .alias("next_opening"),
        )
    )
    return (
        profiles.join(block_stats, ["customer_id", "block"])
        .filter(coalesce("changes", "first_opens"))
        .select(
            "customer_id",
            (col("versions_before") + row_number().over(line_window))
            .cast("int")
            .alias("version_no"),
            "profile.*",
            col("line_id").alias("from_line"),
            coalesce(lead("line_id").over(line_window), "next_opening").alias(
                "to_line"
            ),
        )
    )
