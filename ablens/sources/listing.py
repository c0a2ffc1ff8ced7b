"""List all input files, including the empty and hidden files that Spark's readers silently skip."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ablens.sources import folders


class FileListing(NamedTuple):
    """Fully qualified file paths, split into those Spark reads and those it skips."""

    readable: list[str]
    overlooked: list[str]


def list_input_files(spark: SparkSession, path: str) -> FileListing:
    """Recursively list the files at a path or glob, excluding success markers. Raises if nothing matches."""
    listing = FileListing([], [])
    for depth, file_path, size in folders.walk_files(spark, path):
        path_parts = file_path.split("/")[-max(depth, 1) :]
        if path_parts[-1] != folders.SUCCESS_MARKER:
            is_hidden = any(
                re.fullmatch(r"_[^=]*|\..*|.*\._COPYING_", part) for part in path_parts
            )
            (listing.overlooked if is_hidden or not size else listing.readable).append(
                file_path
            )
    return listing


def paths_to_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Create a DataFrame with a single ``path`` column."""
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def read_skipped_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files on the executors with Arrow and return ``path, content``. Content is null if the read fails."""

    def read_bytes(path: str) -> bytes | None:
        try:
            if path.startswith("file:"):
                file_system, location = fs.LocalFileSystem(), path.removeprefix("file:")
            else:
                file_system, location = fs.FileSystem.from_uri(
                    path.replace("s3a://", "s3://", 1)
                )
            with file_system.open_input_file(location) as file:
                return file.read()
        except (OSError, pa.ArrowException):
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].tolist():
                yield pa.record_batch(
                    {
                        "path": [path],
                        "content": pa.array([read_bytes(path)], pa.binary()),
                    }
                )

    return paths_to_df(spark, paths).mapInArrow(
        read_partition, "path string, content binary"
    )
