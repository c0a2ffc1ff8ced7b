"""JSON Lines utilities: file reading, strict line parsing and field profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from ablens.plans.scratch import materialize
from ablens.session import defaults
from ablens.sources.text_files import repartition_gzip_input

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Session config that makes variant parsing keep the last value of a duplicate key instead of failing.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps Spark variant types to column types.
_VARIANT_TYPE_MAPPING = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read plain or gzip JSON Lines files. Without a schema, one is inferred in an extra pass.

    A malformed line becomes a row of nulls. Use ``parse_object`` on the raw lines to quarantine such records.
    """
    return repartition_gzip_input(
        spark.read.json(path, schema, recursiveFileLookup=True, **_STRICT_JSON_OPTIONS),
        path,
    )


def parse_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line, returning null unless it is exactly one JSON object that conforms to ``schema``.

    ``from_json`` ignores anything after the first object, so two concatenated records would parse as
    one. Wrapping the line in an envelope forces the parser to consume all of it. Checking that it is
    also a single element of a plain array ensures the line does not close the envelope itself.
    """
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add("closed", "boolean")
        .add("error", "string")
    )
    wrapped = concat(lit('{"items":['), line, lit('],"closed":true}'))
    parsed = from_json(
        wrapped,
        envelope_schema,
        {"columnNameOfCorruptRecord": "error", **_STRICT_JSON_OPTIONS},
    )

    def extract_single_item(result: Column) -> Column:
        is_valid = (
            result["closed"] & result["error"].isNull() & (size(result["items"]) == 1)
        )
        return when(is_valid, result["items"][0])

    is_single_item = json_array_length(concat(lit("["), line, lit(",0]"))) == 2
    # Bind the result to a lambda variable via a one-element array to avoid reparsing on each field access.
    return when(is_single_item, transform(array(parsed), extract_single_item)[0])


def is_object(line: Column) -> Column:
    """Check whether a line is exactly one JSON object, regardless of its values."""
    return parse_object(line, MapType(StringType(), StringType())).isNotNull()


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return ``field_name, inferred_type, filled_lines, object_lines`` for each top-level key in ``line_text``.

    Every line containing exactly one object is scanned, so a single mismatched value widens the type:
    integers mixed with other numbers become ``double``, and any other mix becomes ``string``. If a line
    has duplicate keys, the last value is used.
    """
    with defaults(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        type_counts = materialize(_count_field_types(lines))
    observed_types = sort_array(collect_set("kind"))
    inferred_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        type_counts.filter(isnotnull("field_name"))
        .groupBy("field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum(when(isnotnull("kind"), col("lines")).otherwise(0)).alias(
                "filled_lines"
            ),
        )
        .withColumn("object_lines", type_counts.select(F.sum("lines_begun")).scalar())
    )


def _count_field_types(lines: DataFrame) -> DataFrame:
    """Return ``field_name, kind, lines, lines_begun``; ``lines_begun`` counts each object once, at its first key."""
    fields = parse_object(col("line_text"), MapType(StringType(), VariantType()))
    keys = map_keys("fields")
    later_keys = F.slice(keys, col("pos") + 2, size(keys))
    is_overridden = col("repeats_a_key") & array_contains(later_keys, col("key"))
    return (
        # The explode blocks predicate pushdown, which would otherwise parse each line again in the filter.
        lines.select(explode(array(fields)).alias("fields"))
        .filter(isnotnull("fields"))
        .withColumn("repeats_a_key", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode_outer("fields"))
        .groupBy(
            col("key").alias("field_name"),
            when(~is_overridden, _infer_value_type("value")).alias("kind"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(zeroifnull("pos") == 0).alias("lines_begun"),
        )
    )


def _infer_value_type(variant_col: str) -> Column:
    """Infer the type of a single JSON value, returning null for a JSON null."""
    outer_type = substring_index(
        substring_index(schema_of_variant(variant_col), "<", 1), "(", 1
    )
    type_map = map_from_arrays(
        lit(list(_VARIANT_TYPE_MAPPING)), lit(list(_VARIANT_TYPE_MAPPING.values()))
    )
    return try_element_at(type_map, outer_type)
