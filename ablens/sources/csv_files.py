"""Read and write RFC 4180 CSV: embedded quotes are doubled and backslashes are literal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    from_csv,
    get,
    length,
    lit,
    lower,
    min_by,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ablens.functions.text import is_not_blank, quoted
from ablens.functions.times import parse_utc
from ablens.plans.joins import lookup_join
from ablens.plans.scratch import store
from ablens.sources.folders import require_safe_to_overwrite
from ablens.sources.schemas import as_struct
from ablens.sources.text_files import repartition_gzip_input

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable on read, so keep them small.
_ROWS_PER_FILE = 1_000_000

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    check_headers: bool = False,
) -> DataFrame:
    """Read plain or gzip CSV files, each with a header and one record per line.

    With a schema, fields are mapped by position. Empty and missing fields become null, extra fields are
    dropped, and a value that cannot be cast becomes null without affecting the rest of its row. With
    ``check_headers``, the read fails if a file's header does not match the schema.
    Without a schema, column names come from the header and types are inferred in an extra pass.
    """
    reader = spark.read.options(
        header=True,
        recursiveFileLookup=True,
        enforceSchema=not check_headers,
        **DIALECT,
    )
    if schema is None:
        return repartition_gzip_input(reader.csv(path, inferSchema=True), path)
    schema = as_struct(schema)
    return _cast_to_schema(
        repartition_gzip_input(
            reader.csv(path, schema=_to_string_schema(schema)), path
        ),
        schema,
    )


def parse_csv_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace ``line_text`` (one CSV record per row) with its parsed fields, cast as in ``read_csv``."""
    schema = as_struct(schema)
    fields = from_csv("line_text", _to_string_schema(schema).toDDL(), DIALECT)
    passthrough_cols = [quoted(name) for name in lines.columns if name != "line_text"]
    return _cast_to_schema(
        lines.withColumn("_fields", fields).select(*passthrough_cols, "_fields.*"),
        schema,
    )


def parse_csv_by_header(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the non-blank data lines in ``line_id, file_name, line_no, line_text`` and append the typed fields.

    Each column is resolved by exact name against its file's header (line 1), and is null if absent from it.
    """
    schema, is_header = as_struct(schema), col("line_no") == 1
    headers = (
        lines.filter(is_header)
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("header"))
    )
    headers = store(headers, "headers")
    max_commas = headers.select(F.max(regexp_count("header", lit(",")))).first()[0] or 0
    positional_schema = ", ".join(f"_{i} string" for i in range(max_commas + 1))

    def with_fields(df: DataFrame, text_col: str) -> DataFrame:
        parsed = df.withColumn(
            "_fields", from_csv(text_col, positional_schema, DIALECT)
        )
        return parsed.withColumn("_fields", array("_fields.*"))

    indices = array(
        *[array_position("_fields", name).cast("int") - 1 for name in schema.names]
    ).alias("_places")
    layouts = with_fields(headers, "header").select("file_name", indices)
    records = lookup_join(
        lines.filter(~is_header & is_not_blank(col("line_text"))),
        layouts,
        ["file_name"],
        "left",
    )
    fields = [
        get("_fields", col("_places")[i]).alias(name)
        for i, name in enumerate(schema.names)
    ]
    return _cast_to_schema(
        with_fields(records, "line_text").select(*lines.columns, *fields), schema
    )


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    return length(regexp_replace(line, r'"[^"]*"?|[^",]+', "")) + 1


def header_status(header: Column, schema: StructType | str) -> Column:
    """Return ``ok`` if the header matches the schema's columns exactly, else ``reordered`` or ``wrong_header``."""
    names = transform(
        split(header, ","), lambda name: regexp_replace(name, r'^"(.*)"\z', "$1")
    )
    expected = lit(as_struct(schema).names)
    same_names = sort_array(names) == sort_array(expected)
    return (
        when(names == expected, "ok")
        .when(same_names, "reordered")
        .otherwise("wrong_header")
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV directory with a header in each file, overwriting existing output by default.

    Commas, quotes, line breaks and leading or trailing spaces are preserved. Nulls and empty strings
    both become empty fields.
    """
    if mode == "overwrite":
        require_safe_to_overwrite(df.sparkSession, path)
    options = {
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": _ROWS_PER_FILE,
        **DIALECT,
    }
    df.write.options(**options).csv(path, mode=mode, header=True)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory written by ``write_csv``, allowing multiline fields."""
    return spark.read.options(**DIALECT).csv(
        path, schema=schema, header=True, multiLine=True, lineSep="\n"
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV directory, overwriting existing output, and read it back."""
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in schema])


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.withColumns(
        {
            field.name: _strict_cast(quoted(field.name), field.dataType)
            for field in schema
        }
    )


def _strict_cast(col_name: str, data_type: DataType) -> Column:
    """Cast more strictly than Spark, which accepts ``yes`` as true, ``1d`` as 1.0 and ``2024`` as a timestamp."""
    if isinstance(data_type, TimestampNTZType):
        return parse_utc(col_name)
    text = col(col_name)
    value = text.try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return when(lower(text).isin("true", "false"), value)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), value)
    return value
