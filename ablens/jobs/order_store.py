"""The persisted order table, updated by upserting deliveries of new and corrected orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from ablens.functions.times import parse_utc
from ablens.operators.orders import VERSION_ORDER
from ablens.sources.batch_table import AppendOnlyTable, UpsertTable
from ablens.sources.order_export import (
    ORDER_COLUMNS,
    parse_order_lines,
    split_by_status,
)
from ablens.sources.progress import iter_incremental_batches

# For each order, the row that sorts highest on these columns is kept. Received records count as delivery 0.
_PRECEDENCE_COLUMNS = ("delivery_no", "line_id", *VERSION_ORDER)
_DETAIL_COLUMNS = tuple(
    name
    for name in (*ORDER_COLUMNS, "line_text")
    if name not in ("order_id", *_PRECEDENCE_COLUMNS)
)


class OrderStore:
    """A table holding the latest row for each order id.

    A merge shuffles and writes only the incoming orders, and commits atomically. It is idempotent and
    independent of row order, so an interrupted or repeated merge never loses or duplicates data, and
    inputs with appended rows can safely be passed again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._orders = UpsertTable(spark, f"{folder}/orders", ["order_id"])

    def receive(self, records: DataFrame) -> None:
        """Ingest newly received records, keeping the latest version of each order."""
        for batch in iter_incremental_batches(
            records, "received_at", f"{self._folder}/progress/received"
        ):
            null_columns = {
                "line_id": lit(None).cast("long"),
                "line_text": lit(None).cast("string"),
            }
            orders = batch.filter(isnotnull("order_id")).withColumn(
                "ordered_at", parse_utc("order_created_at")
            )
            self._fold_in(0, orders.withColumns(null_columns))

    def merge(self, delivery_no: int, lines: DataFrame) -> None:
        """Merge the unprocessed ``line_id, line_text`` rows of a delivery. Deliveries are numbered from 1.

        For each order, the line with the highest id is upserted, replacing the entire stored row. Non-blank
        lines that do not parse as an order with an id go to the delivery's quarantine. Raises if lines
        already merged under this delivery number have been changed or removed.
        """
        if delivery_no < 1:
            raise ValueError("Deliveries are numbered from 1")
        delivery_log = self._delivery(delivery_no)
        checkpoint_path = f"{self._folder}/progress/delivery-{delivery_no}"
        for batch in iter_incremental_batches(
            lines.select("line_id", "line_text"), "line_id", checkpoint_path
        ):
            parsed = parse_order_lines(batch, require_basket=False, require_id=True)
            orders = split_by_status(
                delivery_log.append(parsed, partition_by="status")
            ).orders
            self._fold_in(
                delivery_no,
                orders.withColumn("received_at", lit(None).cast("timestamp_ntz")),
            )

    def read(self) -> DataFrame:
        """Return each order with its ``outcome`` from the last delivery: kept, updated or inserted.

        If an order's delivered basket did not match the schema, its raw line is kept in ``line_text``.
        """
        orders = self._orders.read()
        # Predicate pushdown uses Parquet statistics to skip the files for received orders and the first delivery.
        later_deliveries = self._orders.history().filter(col("delivery_no") > 1)
        last_delivery = coalesce(
            later_deliveries.select(F.max("delivery_no")).scalar(), lit(1)
        )
        outcome = (
            when(col("delivery_no") < last_delivery, "kept")
            .when(col("first_delivery_no") < col("delivery_no"), "updated")
            .otherwise("inserted")
        )
        return orders.select(*ORDER_COLUMNS, "line_text", outcome.alias("outcome"))

    def quarantine(self, delivery_no: int) -> DataFrame:
        """Return ``line_id, line_text`` for a delivery's quarantined lines."""
        lines = self._delivery(delivery_no).read(
            schema="line_id long, line_text string, status string"
        )
        return split_by_status(lines).quarantine.drop("batch").distinct()

    def _delivery(self, delivery_no: int) -> AppendOnlyTable:
        return AppendOnlyTable(self._spark, f"{self._folder}/deliveries/{delivery_no}")

    def _fold_in(self, delivery_no: int, orders: DataFrame) -> None:
        tagged_orders = orders.withColumns(
            dict.fromkeys(["delivery_no", "first_delivery_no"], lit(delivery_no))
        )
        incoming = tagged_orders.select(
            "order_id", *_PRECEDENCE_COLUMNS, *_DETAIL_COLUMNS, "first_delivery_no"
        )
        if self._orders.last_batch_id() is None:
            self._orders.upsert(
                self._orders.next_batch_id(), _get_latest_records(incoming)
            )
        else:
            self._orders.revise(
                orders.select("order_id"),
                lambda existing: _get_latest_records(incoming.unionByName(existing)),
            )


def _get_latest_records(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("order_id").agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, *_DETAIL_COLUMNS)).alias("row"),
        F.min("first_delivery_no").alias("first_delivery_no"),
    )
    return latest.select("order_id", "row.*", "first_delivery_no")
