"""Test that stored tables track growing inputs, cost scales with batch size, and hot keys do not cause task skew."""

import json
from datetime import datetime, timedelta

import pytest

from ablens.jobs import intake
from ablens.jobs.daily_refresh import DailyKpiTable
from ablens.jobs.order_store import OrderStore
from ablens.jobs.user_sketches import store_daily_sketches
from ablens.operators.orders import standardize_orders
from ablens.operators.segments import build_kpi_cube
from ablens.plans import pruning
from ablens.plans.pruning import KeyBloomFilter
from ablens.plans.scratch import store
from ablens.queries.catalog import discover_queries, load_sql_definition
from ablens.sources.progress import ChangedInputError
from ablens.sources.schemas import RECEIVED_ORDER_SCHEMA
from ablens.streaming.base import FileStreamSource
from ablens.streaming.bursts import OrderBursts
from ablens.streaming.totals import DailyArmKpis, PlatformWindows
from tests.helpers import (
    SimulatedWriteFailure,
    assert_matches_sql,
    assert_rows,
    create_df,
    rows,
    settings,
    inject_write_failure,
    table,
    watching,
)
from tests.samples import (
    make_edge_case_tables,
    make_line_rows,
    make_order,
    write_parquet,
    write_tables,
)

HISTORY_ORDER_COUNT = 30_000


def generate_orders(spark, start, stop):
    """Generate synthetic orders 20 seconds apart, each in a unique district. A third belong to the guest account."""
    timestamp_expr = "TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL '20' SECOND"
    orders = spark.range(start, stop, numPartitions=8).selectExpr(
        "concat('o', id) AS order_id",
        "IF(id % 3 = 0, 'guest', concat('c', id % 5000)) AS customer_id",
        f"replace(string({timestamp_expr}), ' ', 'T') AS order_created_at",
        "double(id % 997) AS order_total_amount",
        "string(id) AS delivery_address_district",
        f"{timestamp_expr} AS received_at",
    )
    return store(orders.to(RECEIVED_ORDER_SCHEMA), "made-up-orders")


@pytest.fixture(scope="module")
def history(spark):
    return generate_orders(spark, 0, HISTORY_ORDER_COUNT)


@pytest.fixture(scope="module")
def batch(spark):
    """Return a batch of 50 resent orders and 50 new orders."""
    return generate_orders(spark, HISTORY_ORDER_COUNT - 50, HISTORY_ORDER_COUNT + 50)


@pytest.fixture(scope="module")
def members(history):
    return store(
        history.selectExpr("customer_id", "'target' AS arm").distinct(), "members"
    )


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        yield


@pytest.mark.parametrize("name", ["refresh_daily_kpis", "upsert_order_delivery"])
def test_rerun_picks_up_new_input_after_write_failure(spark, data_dirs, tmp_path, name):
    full_tables = make_edge_case_tables()
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    full_tables["food_orders"].sort(key=lambda record: record["received_at"])
    incremental_tables = {
        key: full_tables[key]
        for key in ("food_orders", "order_json_lines", "ab_assignments")
    }
    write_tables(
        input_dir,
        **{
            key: records[: len(records) // 2 : 2]
            for key, records in incremental_tables.items()
        },
    )
    with inject_write_failure("batch=1"), pytest.raises(SimulatedWriteFailure):
        discover_queries()[name](spark, str(input_dir), output_dir)

    # Append both late-arriving rows within the range already seen and new rows beyond it.
    for key, records in incremental_tables.items():
        half = len(records) // 2
        write_parquet(
            input_dir / f"{key}.parquet" / "more.parquet",
            key,
            records[1:half:2] + records[half:],
        )
    for _ in range(2):
        assert_matches_sql(
            discover_queries()[name](spark, str(input_dir), output_dir),
            data_dirs["awkward"],
            load_sql_definition(name),
        )


def test_rejects_reused_batch_id_with_different_input(spark, tmp_path):
    daily = DailyKpiTable(spark, f"{tmp_path}/daily")
    members = create_df(spark, [], "customer_id string, arm string")
    daily.apply(1, table(spark, "food_orders", [make_order("a", "c", None)]), members)
    with pytest.raises(ChangedInputError):
        daily.apply(
            1, table(spark, "food_orders", [make_order("b", "c", None)]), members
        )

    orders = OrderStore(spark, f"{tmp_path}/store")
    orders.merge(
        1, table(spark, "order_json_lines", make_line_rows(['{"order_id": "a"}']))
    )
    with pytest.raises(ChangedInputError):
        orders.merge(
            1, table(spark, "order_json_lines", make_line_rows(['{"order_id": "b"}']))
        )


def test_small_batch_does_not_shuffle_stored_versions(
    spark, as_if_large, history, batch, members, tmp_path
):
    daily = DailyKpiTable(spark, str(tmp_path))
    daily.apply(0, history, members)
    with watching(spark) as metrics:
        daily.apply(1, batch, members)
    assert metrics.shuffled_rows < members.count() + 1_000
    assert (
        sum(count for (count,) in rows(daily.read(), "orders"))
        == HISTORY_ORDER_COUNT + 50
    )


def test_small_upsert_does_not_shuffle_stored_orders(
    spark, as_if_large, history, batch, tmp_path
):
    orders = OrderStore(spark, str(tmp_path))
    orders.receive(history)
    lines = make_line_rows(
        [json.dumps({"order_id": order_id}) for (order_id,) in rows(batch, "order_id")]
    )
    with watching(spark) as metrics:
        orders.merge(1, table(spark, "order_json_lines", lines))
        outcomes = dict(rows(orders.read().groupBy("outcome").count()))
    assert metrics.shuffled_rows < 2_000
    assert outcomes == {"kept": HISTORY_ORDER_COUNT - 50, "updated": 50, "inserted": 50}


def test_read_after_upsert_scans_once_without_shuffling_orders(
    spark, as_if_large, history, batch, tmp_path
):
    orders = OrderStore(spark, str(tmp_path))
    orders.receive(history)
    lines = make_line_rows(
        [json.dumps({"order_id": order_id}) for (order_id,) in rows(batch, "order_id")]
    )
    orders.merge(1, table(spark, "order_json_lines", lines))
    with watching(spark) as metrics:
        outcomes = rows(orders.read(), "outcome")
    assert metrics.read_rows < HISTORY_ORDER_COUNT + 1_000
    assert metrics.shuffled_rows < 100
    assert len(outcomes) == HISTORY_ORDER_COUNT + 50


@pytest.mark.parametrize("slots", [1, 1_000])
def test_upsert_retains_bloom_filter_false_positives(
    spark, as_if_large, monkeypatch, tmp_path, slots
):
    def make_batch(order_ids):
        return table(
            spark,
            "order_json_lines",
            make_line_rows(
                [json.dumps({"order_id": order_id}) for order_id in order_ids]
            ),
        )

    monkeypatch.setattr(pruning, "_MAX_SLOTS", slots)
    # Synthetic IDs, including null, empty and duplicate values.
    ids = ["", *map(str, range(200))]
    orders = OrderStore(spark, str(tmp_path))
    reopened = OrderStore(spark, str(tmp_path))
    orders.receive(
        table(
            spark,
            "food_orders",
            [make_order(order_id, "c", None) for order_id in [None, *ids, *ids]],
        )
    )
    orders.merge(1, make_batch([None, "new", "new", *ids[:20]]))
    expected = {
        **dict.fromkeys(ids, "kept"),
        **dict.fromkeys(ids[:20], "updated"),
        "new": "inserted",
    }
    for reader in (orders, reopened):
        assert_rows(reader.read().select("order_id", "outcome"), list(expected.items()))

    reopened.merge(2, make_batch([]))
    reopened.merge(3, make_batch(ids[100:]))
    expected = {
        **dict.fromkeys(expected, "kept"),
        **dict.fromkeys(ids[100:], "updated"),
    }
    assert_rows(orders.read().select("order_id", "outcome"), list(expected.items()))


def test_small_batch_does_not_shuffle_long_running_burst(
    spark, as_if_large, history, batch, members, tmp_path
):
    job = OrderBursts(
        FileStreamSource(spark, str(tmp_path), RECEIVED_ORDER_SCHEMA),
        members,
        f"{tmp_path}/output",
    )
    job.store(standardize_orders(history), 0)
    with watching(spark) as metrics:
        job.store(standardize_orders(batch), 1)
    assert metrics.shuffled_rows < 4_000
    start = datetime(2024, 1, 1)
    assert rows(job.read()) == [
        ("guest", "target", start, start + timedelta(minutes=10_016), 10_017)
    ]


@pytest.mark.parametrize("job", [DailyArmKpis, PlatformWindows])
def test_stream_started_on_empty_directory_avoids_hot_key_skew(
    spark, uncoalesced, history, members, tmp_path, job
):
    (tmp_path / "landing").mkdir()
    totals = job(
        FileStreamSource(spark, f"{tmp_path}/landing", RECEIVED_ORDER_SCHEMA),
        members,
        f"{tmp_path}/output",
    )
    stream = totals.start(every="200 milliseconds")
    try:
        with watching(spark) as metrics:
            history.coalesce(1).write.parquet(f"{tmp_path}/landing", mode="append")
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert metrics.largest_task < HISTORY_ORDER_COUNT / 5
    assert (
        sum(count for (count,) in rows(totals.read(), "orders")) == HISTORY_ORDER_COUNT
    )


def test_kpi_cube_avoids_skew_from_customer_in_many_districts(
    spark, uncoalesced, history, members
):
    with watching(spark) as metrics:
        cube = store(build_kpi_cube(standardize_orders(history), members), "cube")
    assert metrics.largest_share < 0.2
    assert rows(cube.filter("grouped_by = ''"), "users", "orders") == [
        (5001, HISTORY_ORDER_COUNT)
    ]


def test_validation_scans_orders_twice_and_is_idempotent(
    spark, as_if_large, history, members, tmp_path
):
    records = history.fillna({"merchant_id": "m"})
    assigned = members.filter("customer_id != 'c7'")
    restaurants = create_df(spark, [("m",)], "id string")
    for _ in range(2):
        with watching(spark) as metrics:
            valid, quarantine = intake.validate_orders(
                records, assigned, restaurants, str(tmp_path)
            )
        assert metrics.scans_of("made-up-orders") == 2
        assert (valid.count(), rows(quarantine, "reasons")) == (
            HISTORY_ORDER_COUNT - 4,
            [("unassigned_customer",)] * 4,
        )


def test_sketches_support_full_and_per_day_overwrite(spark, tmp_path):
    def write_sketches(days, **options):
        facts = [("c", "target", "d", 1, 1.0, datetime(2024, 1, day)) for day in days]
        ddl = "customer_id string, arm string, district string, order_id int, amount double, ordered_at timestamp_ntz"
        sketches = store_daily_sketches(
            create_df(spark, facts, ddl), str(tmp_path), **options
        )
        return sketches.selectExpr("day(order_date)", "row_count")

    assert_rows(write_sketches([1, 2]), [(1, 1), (2, 1)])
    assert_rows(
        write_sketches([2, 2, 3], keep_other_days=True), [(1, 1), (2, 2), (3, 1)]
    )
    assert_rows(write_sketches([4]), [(4, 1)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    candidates = keys.filter(
        KeyBloomFilter(keys.filter("key IS NULL OR key < 1000")).may_hold("key")
    )
    assert candidates.filter("key IS NULL OR key < 1000").count() == 1000
    assert candidates.count() < 1500
