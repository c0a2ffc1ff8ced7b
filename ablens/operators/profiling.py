"""Data profiling: null counts and numeric distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    nanvl,
    percentile_approx,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from ablens.functions.measures import percentage
from ablens.functions.text import quoted, range_label
from ablens.plans.joins import join_groups
from ablens.plans.ranks import compute_exact_percentiles, value_counts
from ablens.plans.scratch import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 20_000


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name, null_count, null_pct, total_rows`` for each column, most nulls first.

    Runs in a single pass. NaN, empty strings and empty arrays do not count as null.
    """
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(quoted(name))).alias("null_count"),
        )
        for name in df.columns
    ]
    return (
        df.agg(array(*null_counts).alias("counts"), count("*").alias("total_rows"))
        .select(inline("counts"), "total_rows")
        .select(
            "column_name",
            "null_count",
            percentage("null_count", "total_rows").alias("null_pct"),
            "total_rows",
        )
        .orderBy(desc("null_count"), "column_name")
    )


def to_presence_flags(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace non-null values with true, except in numeric columns and those listed in ``keep``.

    The result has the same ``null_profile`` and is much cheaper to join.
    """
    flag_fields = [
        field
        for field in df.schema
        if field.name not in keep and not isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            field.name: when(_null_check_column(field).isNotNull(), True)
            for field in flag_fields
        }
    )


def numeric_summary(
    df: DataFrame, column: str = "amount", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``by, value_count, min_value, mean_value, p50, p95, max_value`` over non-null values in one pass.

    Percentiles are observed values, with a rank error bounded by ``PERCENTILE_ACCURACY``.
    """
    value = col(quoted(column))
    percentiles = percentile_approx(value, [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        df.filter(value.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            avg(value).alias("mean_value"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
            F.max(value).alias("max_value"),
        )
    )


def exact_numeric_summary(
    df: DataFrame,
    column: str = "amount",
    by: Sequence[str] = (),
    with_total: bool = False,
) -> DataFrame:
    """Compute ``numeric_summary`` with exact percentiles for groups that have non-null values.

    ``with_total`` adds a grand total row, in which the ``by`` columns are null.
    """
    counts = value_counts(df, quoted(column), by)
    is_total = col("_pooled")
    counts = counts.select(
        "*", explode(lit([False, True] if with_total else [False])).alias("_pooled")
    )
    counts = materialize(
        counts.withColumns({key: when(~is_total, col(key)) for key in by})
    )
    keys = ["_pooled", *by]
    stats = counts.groupBy(*keys).agg(
        F.sum("weight").alias("value_count"),
        F.min("value").alias("min_value"),
        expr("sum(double(value) * weight) / sum(weight)").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    percentiles = (
        compute_exact_percentiles(counts, [50, 95], keys)
        .groupBy(*keys)
        .agg(F.min("value").alias("p50"), F.max("value").alias("p95"))
    )
    summary = join_groups(stats, percentiles, keys)
    return summary.select(
        *by, "value_count", "min_value", "mean_value", "p50", "p95", "max_value"
    )


def value_bands(
    df: DataFrame, column: str = "amount", width: int = 100, weight: str | None = None
) -> DataFrame:
    """Return a sorted histogram as ``band_start, band, row_count``, labelled ``0–99``, ``100–199`` and so on.

    Bins are left-closed and right-open, so 99.5 is in ``0–99``. Nulls form a bin with an empty label.
    ``weight`` names a column holding the number of rows that each input row represents.
    """
    return (
        df.groupBy(bin_start(column, width).alias("band_start"))
        .agg((F.sum(weight) if weight else count("*")).alias("row_count"))
        .select(
            "band_start",
            range_label(col("band_start"), width - 1).alias("band"),
            "row_count",
        )
        .orderBy("band_start")
    )


def bin_start(column: str, width: int) -> Column:
    """Round the column down to a multiple of ``width``. NaN becomes null."""
    return try_multiply(
        floor(nanvl(col(quoted(column)), lit(None)) / width), lit(width)
    )


def _null_check_column(field: StructField) -> Column:
    """Return the cheapest column with the same nulls as ``field``: for an array of structs, one numeric subfield."""
    column = col(quoted(field.name))
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        for subfield in data_type.elementType:
            if isinstance(subfield.dataType, NumericType):
                return column.getField(subfield.name)
    return column
