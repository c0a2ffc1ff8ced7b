"""Parse the JSON Lines order export into typed orders and quarantine invalid lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from ablens.functions.text import is_not_blank
from ablens.functions.times import parse_utc
from ablens.sources.folders import write_table
from ablens.sources.json_lines import parse_object
from ablens.sources.schemas import EXPORTED_ORDER_SCHEMA

LOADED = "loaded"
QUARANTINED = "quarantined"

ORDER_COLUMNS = (*EXPORTED_ORDER_SCHEMA.names, "ordered_at")

_SCHEMA_WITHOUT_BASKET = StructType(
    [field for field in EXPORTED_ORDER_SCHEMA if field.name != "basket"]
)
_DISH_VARIANT_SCHEMA = StructType().add(
    "basket", ArrayType(StructType().add("dish", VariantType()))
)

# Matches a dish value that is neither a string nor null, or a key that may contain Unicode-escaped letters.
_SUSPECT_DISH_PATTERN = r'"dish"\s*:\s*[^"n\s]|\\u00[67]'


class LoadedOrders(NamedTuple):
    """Typed orders, plus a quarantine with the raw ``line_text`` of all other non-blank lines.

    Loaded orders flagged as ``unfit_basket`` also retain their ``line_text``.
    """

    orders: DataFrame
    quarantine: DataFrame


def parse_order_lines(
    lines: DataFrame, *, require_basket: bool = True, require_id: bool = False
) -> DataFrame:
    """Parse each non-blank ``line_text`` into the order columns and a ``status``. Supports streaming input.

    A line is loaded if it is a single JSON object whose amount and basket match the schema; a quoted
    amount is invalid. All other lines are quarantined with their ``line_text``. Jobs that do not use
    baskets can pass ``require_basket=False`` to also load lines flagged as ``unfit_basket``, with a null
    basket and the raw text retained. Jobs that match orders by id can pass ``require_id=True`` to also
    quarantine orders without one.
    """
    line = col("line_text")
    order = col("_whole")
    if not require_basket:
        null_basket = lit(None).cast(EXPORTED_ORDER_SCHEMA["basket"].dataType)
        order = coalesce(
            order,
            parse_object(line, _SCHEMA_WITHOUT_BASKET).withField("basket", null_basket),
        )
    is_invalid = isnull("order_id" if require_id else "_order")
    return (
        lines.filter(is_not_blank(line))
        .withColumn(
            "_whole",
            when(_has_string_dishes(line), parse_object(line, EXPORTED_ORDER_SCHEMA)),
        )
        .withColumn("_order", order)
        .select(
            "*", "_order.*", parse_utc("_order.order_created_at").alias("ordered_at")
        )
        .withColumns(
            {
                "line_text": when(is_invalid | isnull("_whole"), line),
                "unfit_basket": isnull("_whole") & isnotnull("_order"),
                "status": when(is_invalid, QUARANTINED).otherwise(LOADED),
            }
        )
        .drop("_whole", "_order")
    )


def split_by_status(parsed: DataFrame) -> LoadedOrders:
    """Split the stored output of ``parse_order_lines`` into loaded orders and quarantined lines."""
    status = col("status")
    return LoadedOrders(
        orders=parsed.filter(status == LOADED).drop("status"),
        quarantine=parsed.filter(status == QUARANTINED).drop(
            "status", "unfit_basket", *ORDER_COLUMNS
        ),
    )


def load_orders(lines: DataFrame, path: str, **parse_options: bool) -> LoadedOrders:
    """Parse the lines once and write them to a new directory, partitioned by ``status`` (loaded or quarantined)."""
    return split_by_status(
        write_table(
            parse_order_lines(lines, **parse_options), path, partition_by="status"
        )
    )


def get_last_delivered_orders(lines: DataFrame) -> DataFrame:
    """Return ``order_id, customer_id, ordered_at, amount`` from each order's last valid line by ``line_id``."""
    return (
        parse_order_lines(lines, require_basket=False)
        .groupBy("order_id")
        .agg(
            max_by(
                struct("customer_id", "ordered_at", "order_total_amount"), "line_id"
            ).alias("last"),
            count("order_id").alias("lines"),
        )
        # Filtering on order_id directly would trigger predicate pushdown and parse every line twice.
        .filter("lines > 0")
        .selectExpr(
            "order_id",
            "last.customer_id",
            "last.ordered_at",
            "last.order_total_amount AS amount",
        )
    )


def _has_string_dishes(line: Column) -> Column:
    """Check that dishes are strings or null. Spark coerces any JSON value to string, so suspect lines are reparsed."""
    dish_types = transform(
        parse_object(line, _DISH_VARIANT_SCHEMA)["basket"]["dish"],
        lambda dish: schema_of_variant(dish),
    )
    has_invalid_type = exists(
        dish_types, lambda dish_type: ~dish_type.isin("STRING", "VOID")
    )
    return ~coalesce(
        when(line.rlike(_SUSPECT_DISH_PATTERN), has_invalid_type), lit(False)
    )
