"""Write related tables to a folder with completion markers, so that an interrupted job can resume."""

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ablens.sources import folders
from ablens.sources.progress import load_state, save_state

T = TypeVar("T")

_EDITION_FILE = "_EDITION"
_SCHEMA_FILE = "_SCHEMA"
_MAX_CONCURRENT_JOBS = 8


class UnfinishedTableError(LookupError):
    """Raised when a table is missing, partially written or left over from an earlier edition."""


class Publication:
    """A versioned set of tables in a folder, identified by an edition name.

    A table is complete once it has a marker file with the edition name, which is written after its data.
    Reopening the same edition reuses complete tables and builds the rest; a new edition (the default)
    overwrites them all. Use a new edition whenever the inputs or parameters have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, edition: str | None = None):
        self.spark = spark
        self.folder = folder
        self.edition = edition or uuid.uuid4().hex
        if _read_edition(spark, folder) != self.edition:
            self._mark(folder)

    def step(self, name: str, write: Callable[[str], object]) -> str:
        """Call ``write`` with the step's output path unless the step is already complete, and return the path."""
        path = f"{self.folder}/{name}"
        if _read_edition(self.spark, path) != self.edition:
            write(path)
            self._mark(path)
        return path

    def table(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Build and write a Parquet table unless it is already complete, then read it back."""

        def write(path: str) -> None:
            stored = folders.write_table(build(), path, partition_by, replace=True)
            folders.write_text_file(
                self.spark, f"{path}/{_SCHEMA_FILE}", stored.schema.json()
            )

        return _read_table(self.spark, self.step(name, write))

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run independent ``table`` calls concurrently. If one fails, the others still finish."""
        return run_concurrently(
            self.spark,
            {
                name: partial(self.table, name, build)
                for name, build in builders.items()
            },
        )

    def _mark(self, path: str) -> None:
        save_state(self.spark, f"{path}/{_EDITION_FILE}", self.edition)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder's current edition. Raises ``UnfinishedTableError`` if it is incomplete."""
    edition = _read_edition(spark, folder)
    if edition is None or _read_edition(spark, f"{folder}/{name}") != edition:
        raise UnfinishedTableError(f"{name} in {folder} is not finished")
    return _read_table(spark, f"{folder}/{name}")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Submit independent Spark jobs from a thread pool, so cores stay busy during a job's small final stages."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def _read_edition(spark: SparkSession, path: str) -> object:
    return load_state(spark, f"{path}/{_EDITION_FILE}")


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(folders.read_text_file(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    return spark.read.schema(schema).parquet(path)
