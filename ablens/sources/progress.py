"""High-water mark tracking for incremental processing of an append-only table."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from ablens.functions.text import quoted
from ablens.sources import folders


class ChangedInputError(ValueError):
    """Previously processed rows were modified or deleted, which an incremental run cannot correct."""


def digest(df: DataFrame) -> list:
    """Return the row count and an order-independent checksum."""
    return list(df.agg(_checksum(df, lit(True))).first()[0])


def load_state(spark: SparkSession, path: str) -> object:
    """Return the value written by ``save_state``, or None if the file is missing or truncated."""
    try:
        return json.loads(folders.read_text_file(spark, path) or "null")
    except ValueError:
        return None


def save_state(spark: SparkSession, path: str, value: object) -> None:
    """Store a small value as JSON."""
    folders.write_text_file(spark, path, json.dumps(value))


def iter_incremental_batches(
    df: DataFrame, column: str, state_path: str, num_batches: int = 1
) -> Iterator[DataFrame]:
    """Yield unprocessed rows in equal-width ranges of a numeric or time column, tracking progress in ``state_path``.

    A batch is marked as processed when the caller requests the next one. If late rows appear at or below
    the high-water mark, the entire processed range is replayed, so the caller must be idempotent. The
    first run on an empty table yields one empty batch.
    """

    def is_at_most(bound: object) -> Column:
        return col(column) <= lit(str(bound)).cast(df.schema[column].dataType)

    spark = df.sparkSession
    high_water_mark, saved_digest = load_state(spark, state_path) or (None, None)
    is_processed = is_at_most(high_water_mark) if saved_digest else lit(False)
    new_value = when(~is_processed, col(column))
    processed_digest, full_digest, min_new, max_new = df.agg(
        _checksum(df, is_processed),
        _checksum(df, lit(True)),
        F.min(new_value),
        F.max(new_value),
    ).first()

    if saved_digest and list(processed_digest) != saved_digest:
        if processed_digest[0] <= saved_digest[0]:
            raise ChangedInputError(
                f"The rows up to {column} {high_water_mark} are not those noted in {state_path}"
            )
        yield df.filter(is_processed)
        save_state(spark, state_path, [high_water_mark, processed_digest])
    if min_new is None:
        yield from [] if saved_digest else [df]
        return

    bounds = sorted(
        {
            min_new + (max_new - min_new) * i // num_batches
            for i in range(1, num_batches)
        }
        - {max_new}
    )
    digests = (
        df.agg(
            *[_checksum(df, is_at_most(upper_bound)) for upper_bound in bounds]
        ).first()
        if bounds
        else []
    )
    for upper_bound, cumulative_digest in zip(
        [*bounds, max_new], [*digests, full_digest], strict=True
    ):
        yield df.filter(~is_processed & is_at_most(upper_bound))
        save_state(spark, state_path, [str(upper_bound), cumulative_digest])
        is_processed = is_at_most(upper_bound)


def _checksum(df: DataFrame, condition: Column) -> Column:
    row_hash = xxhash64(*map(quoted, df.columns)).cast("decimal(28,0)")
    return struct(count_if(condition), F.sum(when(condition, row_hash)).cast("string"))
