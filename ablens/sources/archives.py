"""Read CSV files from tar.gz archives, extracting them in memory on the executors.

Python only locates the file and splits it into line-aligned chunks. Line splitting, parsing and casting
run in Spark, with chunks distributed across tasks regardless of archive size. Members are never
extracted to disk, so there is no risk of path traversal.
"""

import gzip
import io
import posixpath
import sys
import tarfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, isnotnull, split
from pyspark.sql.types import StructType

from ablens.functions.text import is_not_blank
from ablens.plans.scratch import new_scratch_dir, store
from ablens.plans.sizes import get_parallelism
from ablens.sources.csv_files import header_status, parse_csv_lines, read_csv
from ablens.sources.listing import list_input_files, read_skipped_files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_CSV_REASON = "holds no CSV file"

_CHUNK_BYTES = 1 << 20
_CHUNK_COLUMNS = ("archive_name", "header", "chunk", "reason")


class UnusableArchiveError(ValueError):
    """An archive is damaged, holds no CSV file, or holds one with other columns than were stated."""


class ArchiveContents(NamedTuple):
    """Extraction result: ``rows`` has ``archive_name`` and the CSV columns; the others have ``archive_name, reason``.

    ``misheaded`` lists archives whose header does not match the schema. Their rows are still parsed by position.
    """

    rows: DataFrame
    unusable: DataFrame
    misheaded: DataFrame


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Load all files at a path or glob as ``archive_name, archive_bytes``.

    Includes empty and hidden files. Each file is limited to 2 GB.
    """
    readable, skipped = list_input_files(spark, path)
    files = read_skipped_files(spark, skipped)
    if readable:
        binary_files = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        ).select(files.columns)
        # Without coalescing, Spark starts a task for every 32 files, no matter how small they are.
        binary_files = binary_files.coalesce(2 * get_parallelism(spark))
        files = binary_files.union(files) if skipped else binary_files
    return files.toDF("archive_name", "archive_bytes")


def extract_csv_chunks(archives: DataFrame) -> DataFrame:
    """Extract each archive's first CSV file as ``archive_name, header, chunk`` rows, or a failure ``reason``.

    Uses the first regular file, in any directory, whose name ends in ``.csv`` and is not a ``._``
    metadata file. The file must have a header and one record per line.
    """
    schema = ", ".join(f"{name} string" for name in _CHUNK_COLUMNS)
    return archives.select("archive_name", "archive_bytes").mapInArrow(
        _unpack_batches, schema
    )


def unpack_csv(
    archives: DataFrame, schema: StructType | str | None = None
) -> ArchiveContents:
    """Parse the output of ``extract_csv_chunks``, casting as in ``read_csv``, and report invalid archives."""
    extracted = store(extract_csv_chunks(archives), "unpacked")
    chunks = extracted.filter(isnotnull("header"))
    schema = schema or _infer_schema(chunks)
    lines = chunks.select(
        "archive_name", explode(split("chunk", "\n")).alias("line_text")
    )
    header_mismatches = chunks.filter(header_status(col("header"), schema) != "ok")
    return ArchiveContents(
        rows=parse_csv_lines(lines.filter(is_not_blank(col("line_text"))), schema),
        unusable=extracted.filter(isnotnull("reason")).select("archive_name", "reason"),
        misheaded=header_mismatches.selectExpr(
            "archive_name", "'has the header ' || header AS reason"
        ).distinct(),
    )


def read_archive_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV rows from the archives at a path or glob. Raises on an unusable archive or a header mismatch."""
    contents = unpack_csv(read_archives(spark, path), schema)
    if failure := contents.unusable.union(contents.misheaded).first():
        raise UnusableArchiveError(f"{failure.archive_name}: {failure.reason}")
    return contents.rows.drop("archive_name")


def _infer_schema(chunks: DataFrame) -> StructType:
    """Infer the schema from all chunks using the CSV reader, which skips the repeated headers."""
    if chunks.isEmpty():
        raise UnusableArchiveError("No archive holds a CSV file to infer a schema from")
    scratch_dir = new_scratch_dir(chunks.sparkSession, "unpacked-csv")
    chunks.select(concat_ws("\n", "header", "chunk")).write.text(scratch_dir)
    return read_csv(chunks.sparkSession, scratch_dir).schema


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string()) for name in _CHUNK_COLUMNS])
    buffer, buffer_size = [], 0
    for batch in batches:
        for name, content in zip(
            batch["archive_name"], batch["archive_bytes"], strict=True
        ):
            for record in _iter_archive_chunks(content.as_py()):
                buffer.append({"archive_name": name.as_py(), **record})
                buffer_size += sum(map(len, record.values()))
                if buffer_size >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_archive_chunks(content: bytes | None) -> Iterator[dict[str, str]]:
    """Yield an archive's CSV as line-aligned chunks, each with the header, or yield a failure reason."""
    if content is None:
        yield {"reason": "cannot be opened: the file is out of reach"}
        return
    try:
        csv_file = _open_first_csv(content)
    except (OSError, EOFError, tarfile.TarError, zlib.error) as error:
        yield {"reason": f"cannot be opened: {error}"}
        return
    if csv_file is None:
        yield {"reason": NO_CSV_REASON}
        return
    if not (first_line := csv_file.readline()):
        yield {"chunk": ""}
        return
    header = first_line.decode("utf-8-sig", errors="replace").rstrip("\r\n")
    while True:
        chunk = csv_file.read(_CHUNK_BYTES) + csv_file.readline()
        yield {
            "header": header,
            "chunk": chunk.replace(b"\r\n", b"\n").decode(errors="replace"),
        }
        if len(chunk) < _CHUNK_BYTES:
            return


def _open_first_csv(content: bytes) -> IO[bytes] | None:
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    # Seeking to the end verifies the checksum, so a corrupt archive fails before it yields any rows.
    uncompressed_size = stream.seek(0, io.SEEK_END)
    stream.rewind()
    archive = tarfile.TarFile(fileobj=stream)
    for member in archive:
        if (
            member.isfile()
            and member.name.endswith(".csv")
            and posixpath.basename(member.name)[:2] != "._"
        ):
            if member.offset_data + member.size > uncompressed_size:
                raise EOFError("the CSV file is cut off")
            return archive.extractfile(member)
    return None
