"""Daily orders and revenue per arm, updated incrementally as late and corrected records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull

from ablens.functions.measures import from_cents, summed_totals, to_cents
from ablens.operators.cohorts import with_arms
from ablens.operators.orders import VERSION_ORDER, standardize_orders
from ablens.operators.temporal import order_date
from ablens.plans.scratch import materialize_with_size_stats
from ablens.sources.batch_table import UpsertTable
from ablens.sources.progress import (
    ChangedInputError,
    digest,
    load_state,
    save_state,
    iter_incremental_batches,
)

_KEYS = ("order_date", "arm")


class DailyKpiTable:
    """Incrementally maintained daily totals over the latest version of each order.

    Each batch first upserts its new order versions alongside the versions they replace; only stored
    versions of the batch's orders are shuffled. The daily table then adds the new versions and subtracts
    the replaced ones, writing only changed rows. Both steps are idempotent per batch id, so an interrupted
    batch is safe to retry. If the members have changed since the last batch, all days are recomputed
    from the stored versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._notes = f"{folder}/notes"
        self._versions = UpsertTable(spark, f"{folder}/versions", ["order_id"])
        self._daily = UpsertTable(spark, f"{folder}/daily", _KEYS)

    def apply(self, batch_id: int, records: DataFrame, members: DataFrame) -> None:
        """Apply a batch of order records. Batch ids must increase, and a replayed batch must have the same records."""
        records = _filter_with_order_id(records)
        last_batch_id = self._versions.last_batch_id()
        records_digest = digest(records)
        state_path = f"{self._notes}/records-{batch_id}"
        if self._versions.has(batch_id):
            if load_state(self._spark, state_path) != records_digest:
                raise ChangedInputError(
                    f"Batch {batch_id} has been taken in with other records"
                )
        elif last_batch_id is not None and (
            last_batch_id > batch_id or not self._daily.has(last_batch_id)
        ):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {last_batch_id}, which is later or unfinished"
            )
        else:
            save_state(self._spark, state_path, records_digest)
        self._take_in(batch_id, records, members, digest(members))

    def catch_up(
        self, records: DataFrame, members: DataFrame, batches: int = 1
    ) -> None:
        """Ingest new records from an append-only table, in batches covering equal ``received_at`` intervals."""
        records = _filter_with_order_id(records)
        members = materialize_with_size_stats(members, "members")
        members_digest = digest(members)
        last_batch_id = self._versions.last_batch_id()
        if last_batch_id is not None:
            self._take_in(last_batch_id, records.limit(0), members, members_digest)
            if self._roster_of(last_batch_id) != members_digest:
                self._take_in(
                    last_batch_id + 1, records.limit(0), members, members_digest
                )
        for batch in iter_incremental_batches(
            records, "received_at", f"{self._notes}/progress", batches
        ):
            self._take_in(
                self._versions.next_batch_id(), batch, members, members_digest
            )

    def read(self) -> DataFrame:
        """Return ``order_date, arm, orders, revenue``, omitting days with no orders left after corrections."""
        revenue = when(col("amounts") > 0, from_cents())
        return (
            self._daily.read()
            .filter("orders > 0")
            .select(*_KEYS, "orders", revenue.alias("revenue"))
        )

    def _take_in(
        self,
        batch_id: int,
        records: DataFrame,
        members: DataFrame,
        members_digest: list,
    ) -> None:
        """Upsert the batch's order versions and update the daily totals, skipping steps already committed."""
        if self._daily.has(batch_id):
            return
        changes = self._versions.upsert(batch_id, self._new_versions(records))
        previous_batch_id = self._daily.last_batch_id()
        save_state(self._spark, f"{self._notes}/members-{batch_id}", members_digest)
        if (
            previous_batch_id is None
            or self._roster_of(previous_batch_id) == members_digest
        ):
            signed_records = changes.selectExpr(
                "stack(2, 1, version, -1, replaced) AS (sign, record)"
            )
            deltas = _signed_totals(signed_records, members)
        else:
            recomputed = _signed_totals(
                self._versions.read().selectExpr("1 AS sign", "version AS record"),
                members,
            )
            deltas = recomputed.union(
                self._daily.read().selectExpr(*_KEYS, "-orders", "-amounts", "-cents")
            )
        totals = deltas.groupBy(*_KEYS).agg(*summed_totals())
        self._daily.add(
            batch_id, totals.filter("orders != 0 OR amounts != 0 OR cents != 0")
        )

    def _roster_of(self, batch_id: int) -> object:
        return load_state(self._spark, f"{self._notes}/members-{batch_id}")

    def _new_versions(self, records: DataFrame) -> DataFrame:
        """Return ``order_id, version, replaced`` for orders that are new or have a newer version in the batch."""
        incoming = records.groupBy("order_id").agg(
            F.max(struct(*VERSION_ORDER)).alias("version")
        )
        if self._versions.last_batch_id() is None:
            return incoming.withColumn(
                "replaced", lit(None).cast(incoming.schema["version"].dataType)
            )
        existing = self._versions.read(records.select("order_id")).selectExpr(
            "order_id", "version AS replaced"
        )
        return incoming.join(existing, "order_id", "left").filter(
            "replaced IS NULL OR version > replaced"
        )


def _filter_with_order_id(records: DataFrame) -> DataFrame:
    return records.select("order_id", *VERSION_ORDER).filter(isnotnull("order_id"))


def _signed_totals(signed_records: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``order_date, arm, orders, amounts, cents`` per customer, weighting each ``record`` by its ``sign``."""
    sign, cents = col("sign"), to_cents()
    by_customer = (
        standardize_orders(
            signed_records.filter(isnotnull("record")).select("sign", "record.*")
        )
        .groupBy("customer_id", order_date())
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(when(cents.isNotNull(), sign).otherwise(0)).alias("amounts"),
            F.sum(sign * zeroifnull(cents)).alias("cents"),
        )
    )
    return with_arms(by_customer, members).select(*_KEYS, "orders", "amounts", "cents")
