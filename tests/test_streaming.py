"""Check that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from ablens.queries.catalog import discover_queries, load_sql_definition
from ablens.sources.schemas import RECEIVED_ORDER_SCHEMA
from ablens.streaming.base import FileStreamSource
from ablens.streaming.bursts import OrderBursts
from ablens.streaming.records import OrderIngest, UniqueOrders
from tests.helpers import assert_rows, create_df, rows, settings
from tests.samples import make_order, write_gzip, write_parquet

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    (commits_dir,) = Path(output_dir).glob("*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_late_order_merges_two_bursts(spark, tmp_path):
    def make_timestamp(hour, minute):
        return datetime(2024, 1, 5, hour, minute)

    def write_landing_file(name, *records):
        orders = [
            make_order(order_id, customer_id, ordered_at.isoformat())
            for order_id, customer_id, ordered_at in records
        ]
        write_parquet(tmp_path / "landing" / f"{name}.parquet", "food_orders", orders)

    members_df = create_df(
        spark, [("c", "target"), ("d", "control")], "customer_id string, arm string"
    )
    job = OrderBursts(
        FileStreamSource(spark, str(tmp_path / "landing"), RECEIVED_ORDER_SCHEMA),
        members_df,
        str(tmp_path / "output"),
    )
    write_landing_file(
        "c",
        ("a", "c", make_timestamp(1, 0)),
        ("b", "c", make_timestamp(1, 10)),
        ("a", "c", make_timestamp(2, 10)),
        ("e", "c", make_timestamp(2, 15)),
    )
    write_landing_file(
        "d", ("x", "d", make_timestamp(1, 0)), ("y", "d", make_timestamp(1, 0))
    )
    assert job.catch_up().count() == 3
    write_landing_file("late", ("f", "c", make_timestamp(1, 40)))
    assert_rows(
        job.catch_up(),
        [
            ("c", "target", make_timestamp(1, 0), make_timestamp(2, 15), 4),
            ("d", "control", make_timestamp(1, 0), make_timestamp(1, 0), 2),
        ],
    )


def test_running_stream_deduplicates_across_micro_batches(spark, tmp_path):
    for file_index, amounts in enumerate([[1.0, 1.0], [1.0, None], [None, 2.0, 1.0]]):
        records = [make_order("o", None, None, amount) for amount in amounts]
        write_parquet(
            tmp_path / "landing" / f"{file_index}.parquet", "food_orders", records
        )
    source = FileStreamSource(
        spark, str(tmp_path / "landing"), RECEIVED_ORDER_SCHEMA, files_per_batch=1
    )
    job = UniqueOrders(source, str(tmp_path / "output"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.log.batch_ids() == [0, 1, 2]
    assert_rows(job.read().select("order_total_amount"), [(None,), (1.0,), (2.0,)])


def test_gzip_exports_are_ingested_from_landing_directory(spark, tmp_path):
    # Synthetic input, including one truncated line.
    write_gzip(
        tmp_path / "landing" / "1.json.gz",
        ['{"order_id": "a"}', "", '{"order_id": "cut'],
    )
    job = OrderIngest(
        FileStreamSource(spark, str(tmp_path / "landing"), "line_text string", "text"),
        str(tmp_path / "output"),
    )
    job.catch_up()
    assert rows(job.tables().orders, "order_id") == [("a",)]
    assert rows(job.tables().quarantine) == [('{"order_id": "cut',)]
