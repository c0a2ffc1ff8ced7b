"""Record-level streaming jobs: order ingestion with a quarantine, and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from ablens.sources.batch_table import AppendOnlyTable
from ablens.sources.order_export import LoadedOrders, parse_order_lines, split_by_status
from ablens.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    FileStreamSource,
    StreamJob,
    UpdateModeJob,
    is_new_key,
    with_batch_time,
)

# A resent record that matches on all of these columns is a duplicate.
DEDUP_KEY_COLUMNS = (
    "order_id",
    "customer_id",
    "order_created_at",
    "order_total_amount",
)


class OrderIngest(StreamJob):
    """Parses each non-blank ``line_text`` and appends it to the orders table or the quarantine.

    Both are partitions of one file sink, whose metadata log commits them atomically and exactly once.
    """

    def writer(self) -> DataStreamWriter:
        parsed = parse_order_lines(self.feed.stream(), require_basket=False)
        return (
            parsed.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/lines")
        )

    def read(self) -> DataFrame:
        """Read all ingested lines with their ``status``."""
        schema = parse_order_lines(self.feed.stream(), require_basket=False).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")

    def tables(self) -> LoadedOrders:
        """Return the orders and quarantine tables."""
        return split_by_status(self.read())


class UniqueOrders(UpdateModeJob):
    """Appends deduplicated records with a non-null order id, regardless of how late duplicates arrive."""

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, source: FileStreamSource, folder: str):
        super().__init__(source, folder)
        self.log = AppendOnlyTable(source.spark, f"{folder}/records")

    def aggregate(self) -> DataFrame:
        orders_with_id = with_batch_time(
            self.feed.stream().filter(isnotnull("order_id"))
        )
        return orders_with_id.groupBy(*DEDUP_KEY_COLUMNS).agg(
            is_new_key().alias("is_new")
        )

    def is_stored(self, batch_id: int) -> bool:
        return self.log.has(batch_id)

    def store(self, updates: DataFrame, batch_id: int) -> None:
        self.log.commit(batch_id, updates.filter("is_new").drop("is_new"))

    def read(self) -> DataFrame:
        return self.log.read().drop("batch")
