"""Query plan checks for performance at scale: column pruning, a single orders scan, and no Python UDFs."""

import re

import pytest

from ablens.queries.catalog import discover_queries
from tests.helpers import get_final_plan, settings

QUERIES = discover_queries()

# The columns each query must read from the orders table.
REQUIRED_COLUMNS = {
    "active_users": {"customer_id"},
    "amount_bands": {"customer_id", "order_total_amount"},
    "arm_kpis": {"customer_id", "order_id", "order_total_amount"},
    "arm_order_gap": {"customer_id", "order_created_at"},
    "balanced_arm_scorecard": {
        "customer_id",
        "order_id",
        "order_total_amount",
        "order_created_at",
    },
    "daily_arm_kpis": {
        "customer_id",
        "order_id",
        "order_total_amount",
        "order_created_at",
    },
    "district_kpis": {
        "customer_id",
        "order_id",
        "order_total_amount",
        "delivery_address_district",
    },
    "rolling_active_users": {"customer_id", "order_created_at"},
    "spend_quantile_lift": {"customer_id", "order_total_amount", "order_created_at"},
}


def get_query_plan(spark, data_dir, query_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_final_plan(QUERIES[query_name](spark, data_dir))


def get_order_scan_schemas(plan):
    return re.findall(r"FileScan .*food_orders.*ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_orders_are_scanned_once_with_column_pruning(
    spark, data_dirs, as_if_large, name
):
    plan = get_query_plan(spark, data_dirs["sf0.001"], name)
    assert [
        set(re.findall(r"(\w+):", scan_schema))
        for scan_schema in get_order_scan_schemas(plan)
    ] == [REQUIRED_COLUMNS[name]]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    # Only the fixed-size table of 99 percentiles may be broadcast without a size check.
    assert ("Broadcast" in plan) == (name == "spend_quantile_lift")


def test_null_profile_prunes_nested_basket_fields(spark, data_dirs):
    (scan_schema,) = get_order_scan_schemas(
        get_query_plan(spark, data_dirs["sf0.001"], "null_profile")
    )
    assert "basket:array<struct<quantity:int>>" in scan_schema


def test_rankings_apply_limit_before_shuffle(spark, data_dirs):
    assert "TakeOrderedAndProject" in get_query_plan(
        spark, data_dirs["sf0.001"], "top_districts_by_orders"
    )
    for name in ("top_restaurants_by_district", "second_order_survival"):
        assert re.search(
            "WindowGroupLimit .*Partial",
            get_query_plan(spark, data_dirs["sf0.001"], name),
        )


def test_building_queries_on_small_tables_triggers_no_spark_jobs(spark, data_dirs):
    sc = spark.sparkContext
    sc.setJobGroup("building", "plans only")
    try:
        for name in REQUIRED_COLUMNS:
            QUERIES[name](spark, data_dirs["sf0.001"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("building") == []
