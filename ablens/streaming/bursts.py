"""Incremental sessionization of orders into bursts. A late record may extend a session or merge two."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ablens.operators.bursts import (
    BURST_GAP_MINUTES,
    update_sessions,
    sessionize_orders,
)
from ablens.operators.cohorts import with_arms
from ablens.operators.orders import standardize_orders
from ablens.sources.batch_table import AppendOnlyTable, UpsertTable
from ablens.streaming.base import FileStreamSource, StreamJob


class OrderBursts(StreamJob):
    """Maintains ``customer_id, arm, started_at, ended_at, orders`` for each burst.

    Spark's session windows cannot count distinct orders and process all of a customer's rows in one task.
    This job instead stores a summary per session and a three-column log of order times. Each batch upserts
    only the affected sessions; the log is filtered map-side and never shuffled.
    """

    def __init__(
        self,
        source: FileStreamSource,
        members: DataFrame,
        folder: str,
        gap_minutes: int = BURST_GAP_MINUTES,
    ):
        super().__init__(source, folder)
        self.members = members
        self.gap_minutes = gap_minutes
        self.times = AppendOnlyTable(source.spark, f"{folder}/order_times")
        self.runs = UpsertTable(
            source.spark, f"{folder}/runs", ["customer_id", "started_at"]
        )

    def writer(self) -> DataStreamWriter:
        order_times = standardize_orders(self.feed.stream()).select(
            "customer_id", "order_id", "ordered_at"
        )
        return order_times.writeStream.foreachBatch(self.store)

    def store(self, order_times: DataFrame, batch_id: int) -> None:
        """Append the batch to the log and upsert its sessions, unless it is already committed."""
        if self.runs.has(batch_id):
            return
        new_orders = self.times.commit(batch_id, order_times.distinct())
        if previous_batch_ids := [
            logged_id for logged_id in self.times.batch_ids() if logged_id < batch_id
        ]:
            existing_sessions = self.runs.read(new_orders.select("customer_id")).filter(
                "orders > 0"
            )
            self.runs.upsert(
                batch_id,
                update_sessions(
                    existing_sessions,
                    self.times.read(previous_batch_ids),
                    new_orders,
                    self.gap_minutes,
                ),
            )
        else:
            self.runs.upsert(batch_id, sessionize_orders(new_orders, self.gap_minutes))

    def read(self) -> DataFrame:
        bursts = with_arms(self.runs.read().filter("orders > 1"), self.members)
        return bursts.select("customer_id", "arm", "started_at", "ended_at", "orders")
