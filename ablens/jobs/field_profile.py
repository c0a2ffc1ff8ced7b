"""Profile the null rate of every field in the order export, including new and nested fields."""

import json
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    schema_of_variant_agg,
    try_parse_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ablens.functions.measures import percentage
from ablens.jobs.publication import Publication
from ablens.operators.cohorts import get_arm_members, attach_arm, select_assignments
from ablens.plans.scratch import store
from ablens.session import defaults
from ablens.sources.archives import read_archives, unpack_csv
from ablens.sources.json_lines import ALLOW_DUPLICATE_KEYS_CONF, parse_object
from ablens.sources.schemas import ASSIGNMENT_SCHEMA
from ablens.sources.text_files import read_lines


def profile_export(
    spark: SparkSession, orders: str, assignments: str, folder: str
) -> DataFrame:
    """Run ``publish_field_profile`` on JSON Lines files and assignment archives, overwriting previous output."""
    members = get_arm_members(
        select_assignments(
            unpack_csv(read_archives(spark, assignments), ASSIGNMENT_SCHEMA).rows
        )
    )
    return publish_field_profile(
        read_lines(spark, orders), store(members, "members"), Publication(spark, folder)
    )


def publish_field_profile(
    lines: DataFrame, members: DataFrame, output: Publication
) -> DataFrame:
    """Write the members' full orders and return their profile: ``field_path, null_count, null_pct, total_rows``.

    Any ``line_text`` containing a single JSON object is an order, counted once per arm its customer is in.
    Field paths use dot notation without array indices; a path counts as null for an order with no
    non-null value at that path. Paths found only in non-members' orders are also listed.

    The output tables are ``orders`` (``customer_id``, ``arm`` and all ``fields`` as a variant), ``field_profile``
    and ``export_schema``, the merged schema of all orders.
    """
    parsed_key = parse_object(
        col("line_text"), StructType().add("customer_id", "string")
    )
    objects = lines.select(
        "line_text", explode(array(parsed_key)).alias("keyed")
    ).filter(isnotnull("keyed"))
    with defaults(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        fields = try_parse_json("line_text").alias("fields")
        paths = _extract_json_paths("line_text").alias("paths")
        parsed_orders = store(
            objects.select("keyed.customer_id", fields, paths), "objects"
        )
    reports = output.tables(
        {
            "orders": lambda: attach_arm(parsed_orders.drop("paths"), members),
            "field_profile": partial(
                _profile_fields, parsed_orders.select("customer_id", "paths.*"), members
            ),
            "export_schema": lambda: parsed_orders.select(
                schema_of_variant_agg("fields").alias("schema")
            ),
        }
    )
    return reports["field_profile"]


def _profile_fields(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Count nulls per field path. Orders are pre-aggregated by their set of non-null paths, which has low cardinality."""
    path_set_counts = store(
        attach_arm(orders.drop("present"), members).groupBy("filled").count(), "shapes"
    )
    non_null_paths = path_set_counts.select(
        explode("filled").alias("field_path"), "count"
    )
    all_paths = orders.select("present").distinct().select(explode("present"), lit(0))
    return (
        non_null_paths.union(all_paths)
        .groupBy("field_path")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "total_rows", path_set_counts.select(zeroifnull(F.sum("count"))).scalar()
        )
        .withColumn("null_count", col("total_rows") - col("count"))
        .select(
            "field_path",
            "null_count",
            percentage("null_count", "total_rows").alias("null_pct"),
            "total_rows",
        )
    )


def _extract_json_paths(json_column: str) -> Column:
    """Extract all paths (``present``) and non-null paths (``filled``) from a JSON object.

    Uses a UDF because Spark SQL cannot traverse arbitrarily nested JSON.
    """

    def collect_paths(text: str) -> tuple[list[bytes], list[bytes]]:
        present = set()
        non_null = set()
        stack = list(json.loads(text).items())
        while stack:
            path, value = stack.pop()
            present.add(path)
            if value is not None:
                non_null.add(path)
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", item) for key, item in value.items()]
            elif isinstance(value, list):
                stack += [(path, item) for item in value]
        return tuple(
            sorted({path.encode(errors="replace") for path in paths})
            for paths in (present, non_null)
        )

    @arrow_udf("present array<string>, filled array<string>")
    def extract_paths(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            dict.fromkeys(["present", "filled"], pa.list_(pa.string()))
        )
        return pa.array(map(collect_paths, texts.tolist()), result_type)

    return extract_paths(json_column)
