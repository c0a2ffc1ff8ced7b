"""Readers for text exports whose files may be gzipped and heavily skewed in size."""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, struct, when

from ablens.plans.sizes import is_broadcastable, get_parallelism
from ablens.sources.listing import paths_to_df, list_input_files, read_skipped_files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip files at a path or glob into one ``line_text`` row per line."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return repartition_gzip_input(lines.withColumnRenamed("value", "line_text"), path)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path, place, line_text`` for every line at a path or glob, including hidden files.

    ``place`` is the sort key within a file. LF and CRLF line endings are stripped. Each file ends with a
    sentinel row with null text, so empty files still appear in the result.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            stream = io.BytesIO(file["content"] or b"")
            line_no = 0
            stream = (
                gzip.GzipFile(fileobj=stream)
                if file["path"].endswith(".gz")
                else stream
            )
            while lines := stream.readlines(1 << 20):
                texts = [
                    line.removesuffix(b"\n").decode(errors="replace") for line in lines
                ]
                line_numbers = list(range(line_no, line_no + len(lines)))
                line_no = line_no + len(lines)
                yield pa.record_batch(
                    {
                        "path": [file["path"]] * len(lines),
                        "line_no": line_numbers,
                        "value": texts,
                    }
                )

    readable_paths, skipped_paths = list_input_files(spark, path)
    lines = paths_to_df(spark, readable_paths + skipped_paths).selectExpr(
        "path", f"{2**63 - 1} AS block_start", "0L AS line_no", "string(NULL) AS value"
    )
    if readable_paths:
        scanned_lines = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
            "value",
        )
        normalized_path = expr(
            "replace(url_decode(replace(file_path, '+', '%2B')), ':///', ':/')"
        )
        lines = lines.union(
            repartition_gzip_input(scanned_lines, path).withColumn(
                "file_path", normalized_path
            )
        )
    if skipped_paths:
        skipped_lines = read_skipped_files(spark, skipped_paths).mapInArrow(
            split_lines, "path string, line_no long, value string"
        )
        lines = lines.union(skipped_lines.selectExpr("path", "0L", "line_no", "value"))
    line_text = regexp_replace("value", r"\r\z", "").alias("line_text")
    return lines.select(
        "path", struct("block_start", "line_no").alias("place"), line_text
    )


def repartition_gzip_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition the rows read from ``path`` across all cores if a large gzip file would cause a straggler task.

    Gzip is not splittable, so one task decompresses each file, but parsing and writing can be parallelized.
    Evenly sized files are not repartitioned, which avoids the shuffle.
    """
    if is_broadcastable(df):
        return df
    spark = df.sparkSession
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    gzip_bytes = when(col("path").endswith(".gz"), col("length")).otherwise(0)
    bytes_per_core = F.sum("length") / spark.sparkContext.defaultParallelism
    is_skewed = files.select(F.max(gzip_bytes) > 2 * bytes_per_core).first()[0]
    return df.repartition(get_parallelism(spark)) if is_skewed else df
