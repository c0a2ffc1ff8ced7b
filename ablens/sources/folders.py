"""Utilities for output directories on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# Spark writes this file last, so a directory without it is uncommitted.
SUCCESS_MARKER = "_SUCCESS"

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Matches Spark output: part files, partition directories, markers, checksums and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|_|\.(part-|_|spark-staging)")


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, replace: bool = False
) -> DataFrame:
    """Write a Parquet table and read it back. The path must not exist unless ``replace`` is set.

    With ``partition_by``, each partition can be read as its own table at ``<path>/<column>=<value>``.
    This is how valid and quarantined rows are split: both tables are written in a single pass and commit,
    so every row ends up in exactly one of them.
    """
    if replace:
        require_safe_to_overwrite(df.sparkSession, path)
    df.write.options(**_WRITE_OPTIONS).parquet(
        path, "overwrite" if replace else "error", partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df`` and return the full Parquet table."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output, so a mistyped path cannot delete unrelated files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    for child in _statuses_to_paths(spark, fs.listStatus(hadoop_path)):
        if not _SPARK_OUTPUT_PATTERN.match(child.rpartition("/")[2]):
            raise FileExistsError(
                f"{path} is not replaced, because {child} is no earlier output"
            )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and working directory, so it resolves the same way everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob and contain a success marker, sorted by path."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{pattern}/{SUCCESS_MARKER}")
    return sorted(
        marker.removesuffix(f"/{SUCCESS_MARKER}")
        for marker in _statuses_to_paths(spark, fs.globStatus(marker_glob))
    )


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[int, str, int]]:
    """Recursively yield the depth, path and size of each file at a path or glob. Raises if nothing matches."""
    for depth in count():
        fs, pattern = _resolve_hadoop_path(spark, path + "/*" * depth)
        listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
            fs.globStatus(pattern)
        )
        entries = re.findall(
            r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+));",
            listing,
            re.DOTALL,
        )
        if not entries and not depth:
            raise FileNotFoundError(path)
        yield from (
            (depth, entry_path, int(size)) for entry_path, size in entries if size
        )
        if all(size for _, size in entries):
            return


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, such as a marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert Hadoop file statuses to paths, fetched from the JVM as one string because there may be thousands."""
    apache = spark._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", listing) if listing else []
