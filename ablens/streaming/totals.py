"""Running campaign totals by day, three-hour window and buyer.

Each batch is pre-aggregated by customer before joining the arm assignments. Even an account with a third
of all orders then contributes one row per period, so hot keys need not be known in advance. Experiment
membership is fixed for the campaign.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, try_divide
from pyspark.sql.streaming import DataStreamWriter

from ablens.functions.measures import order_totals, revenue, summed_totals
from ablens.functions.times import period_start
from ablens.operators.buyers import (
    aggregate_buyer_totals,
    customer_totals,
    build_user_rollup,
)
from ablens.operators.cohorts import with_arms
from ablens.operators.orders import standardize_orders
from ablens.operators.temporal import daily_metrics, order_date
from ablens.plans.scratch import materialize_with_size_stats
from ablens.sources.batch_table import UpsertTable
from ablens.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    FileStreamSource,
    StreamJob,
    UpdateModeJob,
    is_new_key,
    with_batch_time,
)


class _ArmTotals(StreamJob):
    """Base class for streaming order totals keyed by ``keys``. A large members table is materialized once."""

    keys: tuple[str, ...]

    def __init__(self, source: FileStreamSource, members: DataFrame, folder: str):
        super().__init__(source, folder)
        self.members = materialize_with_size_stats(members, "members")
        self.table = UpsertTable(source.spark, f"{folder}/table", self.keys)

    def is_stored(self, batch_id: int) -> bool:
        """Return whether a previous run already committed the batch."""
        return self.table.has(batch_id)


class DailyArmKpis(_ArmTotals):
    """Maintains ``order_date, arm, revenue, orders, revenue_per_order``. The output table is its only state."""

    keys = ("order_date", "arm")

    def writer(self) -> DataStreamWriter:
        orders = standardize_orders(self.feed.stream()).select(
            "customer_id", "order_id", "ordered_at", "amount"
        )
        return orders.writeStream.foreachBatch(self.store)

    def store(self, orders: DataFrame, batch_id: int) -> None:
        """Add the batch to the stored daily totals, unless it is already committed."""
        buyer_totals = aggregate_buyer_totals(orders, self.members, [order_date()])
        self.table.add(batch_id, buyer_totals.groupBy(*self.keys).agg(*summed_totals()))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, *daily_metrics())


class PlatformWindows(_ArmTotals, UpdateModeJob):
    """Maintains ``period_start, platform, arm, users, orders, revenue`` for outage monitoring.

    Streaming does not support exact distinct counts, so the state holds one key per customer and window,
    plus that customer's per-batch totals. New key counts and batch totals are added to the stored windows.
    """

    keys = ("period_start", "platform", "arm")
    settings = ROCKSDB_STATE_STORE_CONF

    def aggregate(self) -> DataFrame:
        group_keys = ["period_start", "platform", "customer_id"]
        return (
            with_batch_time(
                standardize_orders(self.feed.stream()).filter(isnotnull("customer_id"))
            )
            .withColumns(
                {"period_start": period_start("ordered_at"), "batch": col("batch_time")}
            )
            .groupingSets([group_keys, [*group_keys, "batch"]], *group_keys, "batch")
            .agg(*order_totals(), is_new_key().alias("is_new"))
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        customer_windows = with_arms(
            updates.filter(isnotnull("period_start")), self.members
        )
        window_deltas = customer_windows.groupBy(*self.keys).agg(
            expr("count_if(batch IS NULL AND is_new) AS users"),
            expr("sum(orders) FILTER (WHERE batch IS NOT NULL) AS orders"),
            expr("sum(cents) FILTER (WHERE batch IS NOT NULL) AS cents"),
        )
        self.table.add(batch_id, window_deltas)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, "users", "orders", revenue())


class UserRollup(_ArmTotals, UpdateModeJob):
    """Maintains each buyer's ``build_user_rollup`` metrics, plus ``first_at``, ``last_at`` and ``avg_gap_days``.

    Per-customer state is fixed-size and independent of arrival order, because the gaps between
    consecutive orders sum to the number of days between the first and last order.
    """

    keys = ("customer_id", "arm")
    settings = ROCKSDB_STATE_STORE_CONF

    def aggregate(self) -> DataFrame:
        return customer_totals(standardize_orders(self.feed.stream())).drop(
            "amounts", "weekend_orders"
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        avg_gap_days = try_divide(
            datediff("last_at", "first_at"), col("timed") - 1
        ).alias("avg_gap_days")
        buyer_totals = with_arms(updates, self.members)
        self.table.upsert(
            batch_id,
            build_user_rollup(buyer_totals, "first_at", "last_at", avg_gap_days),
        )

    def read(self) -> DataFrame:
        return self.table.read()
