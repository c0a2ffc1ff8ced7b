"""Standardize the order schema and deduplicate orders to their latest version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when
from pyspark.sql.types import StringType, TimestampType

from ablens.functions.times import to_local_time, parse_utc

# Maps export column names to the standard names used by the operators.
EXPORT_COLUMN_MAPPING = {
    "order_created_at": "ordered_at",
    "order_total_amount": "amount",
    "origin_platform": "platform",
    "delivery_address_district": "district",
    "delivery_address_city": "city",
}

# Sort key for deduplication: an order's highest-sorting record is its latest version. Nulls sort lowest.
VERSION_ORDER = ("received_at", "order_total_amount", "order_created_at", "customer_id")


def standardize_orders(
    records: DataFrame,
    time_zone: str = "UTC",
    column_mapping: Mapping[str, str] = EXPORT_COLUMN_MAPPING,
) -> DataFrame:
    """Rename order columns and convert ``ordered_at`` to local time in ``time_zone``.

    ``column_mapping`` maps source names to standard names; other columns pass through. The timestamp may
    be an ISO-8601 string (null if invalid), a ``TIMESTAMP``, or a ``TIMESTAMP_NTZ`` interpreted as UTC.
    """
    source_cols = set(records.columns)
    orders = records.withColumnsRenamed(
        {old: new for old, new in column_mapping.items() if new not in source_cols}
    )
    time_type = orders.schema["ordered_at"].dataType
    if isinstance(time_type, StringType):
        utc_time = parse_utc("ordered_at")
    elif isinstance(time_type, TimestampType):
        utc_time = expr(
            "TIMESTAMP_NTZ'1970-01-01' + unix_micros(ordered_at) * INTERVAL '0.000001' SECOND"
        )
    else:
        utc_time = col("ordered_at").cast("timestamp_ntz")
    return orders.withColumn("ordered_at", to_local_time(utc_time, time_zone))


def replace_order_id_with_flag(orders: DataFrame) -> DataFrame:
    """Replace each non-null ``order_id`` with true, preserving nulls.

    The flag is enough for counting orders and reduces a join's shuffle size by a third.
    """
    return orders.withColumn("order_id", when(isnotnull("order_id"), True))


def get_latest_versions(
    records: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record for each order id, with its record count in ``versions``.

    The result includes the id, the ``VERSION_ORDER`` columns and the ``keep`` columns (by default, all
    others). Records with a null id are dropped. Uses an aggregation rather than a window so that an
    order with millions of duplicates is reduced before the shuffle.
    """
    if keep is None:
        keep = [
            name for name in records.columns if name not in ("order_id", *VERSION_ORDER)
        ]
    return (
        records.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max(struct(*VERSION_ORDER, *keep)).alias("version"),
            count("*").alias("versions"),
        )
        .select("order_id", "version.*", "versions")
    )
