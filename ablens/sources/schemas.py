"""Schemas for the exports and stored tables. Explicit schemas avoid an inference pass over the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


BASKET_TYPE = ArrayType(
    _build_schema(dish=StringType(), quantity=IntegerType(), unit_price=DoubleType())
)

EXPORTED_ORDER_SCHEMA = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    merchant_id=StringType(),
    order_created_at=StringType(),
    order_total_amount=DoubleType(),
    origin_platform=StringType(),
    delivery_address_district=StringType(),
    delivery_address_city=StringType(),
    basket=BASKET_TYPE,
)

RECEIVED_ORDER_SCHEMA = StructType(
    [*EXPORTED_ORDER_SCHEMA, StructField("received_at", TimestampNTZType())]
)

ASSIGNMENT_SCHEMA = _build_schema(customer_id=StringType(), is_target=StringType())

CONSUMER_SCHEMA = _build_schema(
    customer_id=StringType(),
    customer_name=StringType(),
    created_at=TimestampNTZType(),
    active=BooleanType(),
    home_city=StringType(),
    phone_key=StringType(),
    device_key=StringType(),
)

RESTAURANT_SCHEMA = _build_schema(
    id=StringType(),
    restaurant_name=StringType(),
    cuisine=StringType(),
    price_range=IntegerType(),
    minimum_order_value=DoubleType(),
    enabled=BooleanType(),
    merchant_city=StringType(),
)

DELIVERED_LINE_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

ARCHIVE_SCHEMA = _build_schema(archive_name=StringType(), archive_bytes=BinaryType())

TABLE_SCHEMAS = {
    "food_orders": RECEIVED_ORDER_SCHEMA,
    "ab_assignments": ASSIGNMENT_SCHEMA,
    "consumers": CONSUMER_SCHEMA,
    "restaurants": RESTAURANT_SCHEMA,
    "order_json_lines": DELIVERED_LINE_SCHEMA,
    "consumer_csv_lines": DELIVERED_LINE_SCHEMA,
    "restaurant_csv_lines": DELIVERED_LINE_SCHEMA,
    "assignment_archives": ARCHIVE_SCHEMA,
}


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
