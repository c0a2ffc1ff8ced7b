"""Parquet tables with idempotent, numbered batch writes, for jobs that may be interrupted or rerun.

Each batch attempt writes to a new directory, which becomes visible only after Spark commits it.
Nothing is overwritten, so interruptions lose no data, replays create no duplicates, and write cost
scales with batch size rather than table size. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ablens.plans.joins import join_groups
from ablens.plans.pruning import KeyBloomFilter, Prefilter, build_prefilter
from ablens.plans.sizes import is_broadcastable
from ablens.sources import folders


class AppendOnlyTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._finished())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._finished(batch_id))

    def commit(
        self, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if committed := self._finished(batch_id):
            return self.spark.read.schema(df.schema).parquet(committed[batch_id])
        return folders.write_table(
            df, f"{self.path}/batch={batch_id}/attempt={uuid.uuid4()}", partition_by
        )

    def append(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Commit ``df`` with the next batch ID."""
        return self.commit(max(self.batch_ids(), default=-1) + 1, df, partition_by)

    def read(
        self, batch_ids: Sequence[int] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in the ``batch`` column."""
        committed = self._finished()
        requested_ids = committed.keys() if batch_ids is None else set(batch_ids)
        if not requested_ids or not requested_ids <= committed.keys():
            raise FileNotFoundError(f"{self.path} holds no such finished batch")
        paths = [committed[batch_id] for batch_id in requested_ids]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path).drop(
            "attempt"
        )

    def _finished(self, batch_id: int | str = "*") -> dict[int, str]:
        committed_dirs = folders.list_committed_dirs(
            self.spark, f"{self.path}/batch={batch_id}/attempt=*"
        )
        return {
            int(re.search(r"batch=(\d+)/[^/]+$", path)[1]): path
            for path in committed_dirs
        }


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows with matching keys. Keys may be null.

    The table is compacted into a snapshot after ``snapshot_every`` batches, which caps the number of
    batches a read has to merge. Batches and snapshots older than the latest snapshot are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.keys = list(keys)
        self._changes = AppendOnlyTable(spark, f"{path}/changes")
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots")
        self._snapshot_every = snapshot_every
        self._replaced_by: dict[int, Column | None] = {}

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._changes.has(batch_id)

    def last_batch_id(self) -> int | None:
        """Return the latest applied batch ID, or None if the table does not exist yet."""
        return max(self._changes.batch_ids(), default=None)

    def next_batch_id(self) -> int:
        """Return the ID following the latest applied batch, or 0 for a new table."""
        return max(self._changes.batch_ids(), default=-1) + 1

    def add(self, batch_id: int, totals: DataFrame) -> DataFrame:
        """Add one row of totals per key to the stored totals and upsert the result. An all-null sum stays null."""
        if self.last_batch_id() is None:
            return self.upsert(batch_id, totals)
        value_cols = [name for name in totals.columns if name not in self.keys]
        existing = self.read().select(*self.keys, struct(*value_cols).alias("_stored"))
        sums = [
            f"coalesce({name} + _stored.{name}, {name}, _stored.{name}) AS {name}"
            for name in value_cols
        ]
        return self.upsert(
            batch_id,
            join_groups(totals, existing, self.keys, "left").selectExpr(
                *self.keys, *sums
            ),
        )

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch unless it has already been applied, and return its stored rows."""
        snapshot_ids, change_ids = self._layers()
        latest_id = max(snapshot_ids + change_ids, default=batch_id)
        if batch_id < latest_id and not self.has(batch_id):
            raise ValueError(
                f"Batch {batch_id} comes too late: batch {latest_id} is already applied"
            )
        written = self._changes.commit(batch_id, df)
        if batch_id >= latest_id and len(change_ids) >= self._snapshot_every:
            self._snapshots.commit(batch_id, self.read())
        return written

    def revise(
        self, lookup_keys: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``update_fn`` to ``read(lookup_keys)`` and upsert the result as the next batch.

        ``update_fn`` must preserve every input key and may only add keys from ``lookup_keys``, so that the
        prefilter identifies exactly the rows the batch replaces. For the first batch on top of the base
        layer, this instance caches the predicate so ``read`` can avoid a second scan and a join.
        """
        snapshot_ids, change_ids = self._layers()
        batch_id = self.next_batch_id()
        is_first_change = len(snapshot_ids + change_ids) == 1
        prefilter = build_prefilter(lookup_keys, stored=is_first_change)
        self.upsert(batch_id, update_fn(self._current(prefilter)))
        self._replaced_by = {batch_id: prefilter.passes} if is_first_change else {}

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally prefiltered by ``lookup_keys`` (false positives are possible).

        The base layer is usually the largest, so its rows are shuffled only if a later batch may replace them.
        """
        return self._current(
            None if lookup_keys is None else build_prefilter(lookup_keys)
        )

    def history(self) -> DataFrame:
        """Return the current rows plus those replaced since the last snapshot. Requires no merge."""
        base, changes, _ = self._read_layers()
        return base if changes is None else base.unionByName(changes.drop("batch"))

    def _current(self, prefilter: Prefilter | None) -> DataFrame:
        base, changes, change_ids = self._read_layers()
        if changes is None:
            return prefilter(base) if prefilter else base
        if prefilter:
            base = prefilter(base)
            changes = prefilter(changes)
        changed_keys = changes.select(*self.keys)
        if prefilter or is_broadcastable(changed_keys):
            unchanged = join_groups(base, changed_keys, self.keys, "anti")
        elif (is_replaced := self._replaced_by.get(change_ids[-1])) is not None:
            unchanged = base.filter(~is_replaced)
        else:
            may_match = KeyBloomFilter(changed_keys).may_hold(*self.keys)
            unchanged = base.filter(~may_match).union(
                join_groups(base.filter(may_match), changed_keys, self.keys, "anti")
            )
        if len(change_ids) > 1:
            latest_batch = F.max("batch").over(Window.partitionBy(*self.keys))
            changes = changes.withColumn("_newest", latest_batch).filter(
                "batch = _newest"
            )
        return unchanged.unionByName(changes.select(base.columns))

    def _read_layers(self) -> tuple[DataFrame, DataFrame | None, list[int]]:
        """Return the base layer, any later changes with their ``batch`` column, and the IDs of those batches."""
        snapshot_ids, change_ids = self._layers()
        if snapshot_ids:
            base = self._snapshots.read(snapshot_ids)
        else:
            base = self._changes.read(change_ids[:1])
            change_ids = change_ids[1:]
        return (
            base.drop("batch"),
            self._changes.read(change_ids) if change_ids else None,
            change_ids,
        )

    def _layers(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of subsequent batches."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids()
            if [batch_id] > snapshot_ids
        ]
