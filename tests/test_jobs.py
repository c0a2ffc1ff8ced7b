"""Tests for jobs that write data: outputs, failure recovery and idempotency."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from ablens import cli
from ablens.jobs import chart_tables, intake
from ablens.jobs.daily_refresh import DailyKpiTable
from ablens.jobs.order_store import OrderStore
from ablens.jobs.publication import Publication, UnfinishedTableError, read_published
from ablens.queries import jobs
from ablens.queries.catalog import load_sql_definition
from ablens.queries.tables import Tables
from ablens.sources.batch_table import AppendOnlyTable
from tests.helpers import (
    SimulatedWriteFailure,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    create_df,
    rows,
    inject_write_failure,
    table,
    watching,
)
from tests.samples import make_line_rows, make_order, make_tar_gz, write_gzip


def test_publishing_hides_partial_output_and_resumes_after_failure(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    output_dir = str(tmp_path)
    reports_dir = f"{tmp_path}/reports"
    with inject_write_failure("weekday"), pytest.raises(SimulatedWriteFailure):
        jobs.publish_study_reports(spark, data_dir, output_dir, edition="march")
    with pytest.raises(UnfinishedTableError, match="weekday"):
        chart_tables.read_reports(spark, reports_dir)
    assert read_published(spark, reports_dir, "arm").count() == 3
    committed_files = list_data_files(tmp_path) - list_data_files(
        f"{reports_dir}/weekday"
    )

    published = jobs.publish_study_reports(spark, data_dir, output_dir, edition="march")
    assert_matches_sql(
        published, data_dir, load_sql_definition("publish_study_reports")
    )
    assert committed_files < list_data_files(tmp_path)


def test_new_edition_overwrites_tables_and_hides_stale_ones(spark, tmp_path):
    Publication(spark, str(tmp_path)).tables(
        {"a": lambda: spark.range(3), "b": lambda: spark.range(3)}
    )
    Publication(spark, str(tmp_path)).table("a", lambda: spark.range(1))
    assert rows(read_published(spark, str(tmp_path), "a")) == [(0,)]
    with pytest.raises(UnfinishedTableError):
        read_published(spark, str(tmp_path), "b")


def test_fact_table_job_publishes_arm_sizes_before_and_after_balancing(
    spark, data_dirs, tmp_path
):
    facts = jobs.balanced_order_table(spark, data_dirs["sf0.001"], str(tmp_path))
    sizes_before = read_published(spark, f"{tmp_path}/fact_table", "arm_sizes").dropna()
    sizes_after = read_published(spark, f"{tmp_path}/fact_table", "active_users")
    assert set(rows(sizes_after, "assigned")) == {min(rows(sizes_before, "users"))}
    buyer_counts = facts.select("arm", "customer_id").distinct().groupBy("arm").count()
    assert_rows(sizes_after.select("arm", "users"), rows(buyer_counts))


def test_valid_and_quarantined_records_reconcile_with_input(spark, data_dirs, tmp_path):
    tables = Tables(spark, data_dirs["awkward"])
    records = tables.read("food_orders")
    output_dir = f"{tmp_path}/checked"
    valid, quarantined = intake.validate_orders(
        records, tables.members(), tables.read("restaurants"), output_dir
    )
    assert_rows(valid.union(quarantined.drop("reasons")), rows(records))
    assert intake.read_validated(spark, output_dir).passed.count() == valid.count() > 0


def test_archive_ingestion_is_idempotent(spark, data_dirs, tmp_path):
    for _ in range(2):
        ingested = jobs.ingest_assignment_archives(
            spark, data_dirs["awkward"], str(tmp_path)
        )
    assert_rows(ingested, [("a", "c01", "target"), ("a", None, None)])
    assert rows(
        intake.read_assignments(spark, f"{tmp_path}/assignments").unusable,
        "archive_name",
    ) == [("b",)]


def test_cli_runs_study_end_to_end_from_raw_files(spark, tmp_path, capsys):
    # Synthetic exports, including a malformed record and an invalid archive.
    orders = [
        ("o1", "a", 10.0),
        ("o2", "a", 20.01),
        (None, "c", 5.0),
        ("o4", "b", 99.0),
        ("o5", "a", "R$ 5"),
    ]
    keys = ["order_id", "customer_id", "order_total_amount"]
    write_gzip(
        tmp_path / "orders" / "1.json.gz",
        [json.dumps(dict(zip(keys, row, strict=True))) for row in orders],
    )
    write_gzip(
        tmp_path / "consumers" / "1.csv.gz", ["customer_id,customer_name", "a,Ana"]
    )
    write_gzip(tmp_path / "restaurants" / "1.csv.gz", ["id,restaurant_name", "m,Casa"])
    write_gzip(tmp_path / "assignments" / "2.tar.gz", ["download failed"])
    arms_csv = "customer_id,is_target\na,target\nc,control\nd,idle\ne,idle\nb,"
    (tmp_path / "assignments" / "1.tar.gz").write_bytes(
        make_tar_gz({"arms.csv": arms_csv})
    )
    output_dir = str(tmp_path / "output")
    args = [
        f"--{name}={tmp_path / name}"
        for name in ("orders", "assignments", "consumers", "restaurants", "output")
    ]

    with watching(spark) as metrics:
        cli.main(["study", *args, "--edition=first"], spark)

    assert (metrics.scans_of("output/orders"), metrics.scans_of("output/facts")) == (
        1,
        4,
    )
    assert sorted(
        rows(read_published(spark, output_dir, "order_fields"), "field_name")
    ) == sorted(zip(keys))
    assert (
        rows(read_published(spark, output_dir, "register_files"), "status")
        == [("wrong_header",)] * 2
    )
    assert rows(read_published(spark, output_dir, "amount_bands")) == [(0, "0–99", 3)]
    assert_rows(
        read_published(spark, output_dir, "daily_order_value"),
        [(None, 35.01, 2, 17.505)],
    )
    assert rows(read_published(spark, output_dir, "district_kpis")) == [
        (None, 2, 35.01, 17.51)
    ]
    assert "15.01" in capsys.readouterr().out
    assert_rows(
        read_published(spark, output_dir, "headline"),
        [
            ("target", 1, 1, 1, 2, 30.01, 15.01),
            ("control", 1, 1, 1, 0, 5.0, None),
            ("idle", 2, 1, 0, 0, None, None),
        ],
    )
    table_names = {
        path.name for path in Path(output_dir).iterdir() if path.is_dir()
    } - {"assignments"}
    assert len(table_names) == 26 and not any(
        read_published(spark, output_dir, name).isEmpty() for name in table_names
    )
    written_files = list_data_files(output_dir)
    cli.main(["study", *args, "--edition=first"], spark)
    assert list_data_files(output_dir) == written_files


def test_cli_list_query_refresh_and_merge_commands(spark, data_dirs, tmp_path, capsys):
    cli.main(["list"])
    assert "arm_kpis" in capsys.readouterr().out
    data_dir = data_dirs["sf0.001"]
    cli.main(
        ["query", "arm_kpis", f"--data={data_dir}", f"--output={tmp_path}/kpis"], spark
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/kpis"),
        data_dir,
        load_sql_definition("arm_kpis"),
    )
    args = [f"--data={data_dir}", "--number=1"]
    cli.main(
        [
            "refresh",
            *args,
            f"--batch={data_dir}/food_orders.parquet",
            f"--output={tmp_path}/daily",
        ],
        spark,
    )
    assert_matches_sql(
        DailyKpiTable(spark, f"{tmp_path}/daily").read(),
        data_dir,
        load_sql_definition("refresh_daily_kpis"),
    )
    cli.main(
        [
            "merge",
            *args,
            f"--delivery={data_dir}/order_json_lines.parquet",
            f"--output={tmp_path}/store",
        ],
        spark,
    )
    assert "inserted" in capsys.readouterr().out


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    def read_state():
        return rows(
            store.read(), "order_id", "customer_id", "order_total_amount", "outcome"
        )

    store = OrderStore(spark, str(tmp_path))
    ts = "2024-01-05T01:00:00Z"
    initial_orders = [
        make_order("a", "c", ts),
        make_order("a", "c", ts, 2.0, received=1),
        make_order("b", "c", ts),
    ]
    store.receive(table(spark, "food_orders", initial_orders))
    # Synthetic JSON lines; the last two in the batch are invalid.
    invalid_lines = ['{"customer_id": "no id"}', '{"order_id": "cut']
    valid_lines = [
        '{"order_id": "b", "order_total_amount": 7}',
        '{"order_id": "b"}',
        '{"order_id": "new"}',
        "",
    ]
    first_batch = table(
        spark, "order_json_lines", make_line_rows(valid_lines + invalid_lines)
    )

    with inject_write_failure("batch=1"), pytest.raises(SimulatedWriteFailure):
        store.merge(1, first_batch)
    assert_rows(read_state(), [("a", "c", 2.0, "kept"), ("b", "c", 10.0, "kept")])
    for _ in range(2):
        store.merge(1, first_batch)
        assert_rows(
            read_state(),
            [
                ("a", "c", 2.0, "kept"),
                ("b", None, None, "updated"),
                ("new", None, None, "inserted"),
            ],
        )
    assert_rows(store.quarantine(1).select("line_text"), list(zip(invalid_lines)))

    store.merge(
        2,
        table(
            spark,
            "order_json_lines",
            make_line_rows(['{"order_id": "new", "customer_id": "d"}']),
        ),
    )
    store.merge(1, first_batch)
    assert_rows(
        read_state(),
        [
            ("a", "c", 2.0, "kept"),
            ("b", None, None, "kept"),
            ("new", "d", None, "updated"),
        ],
    )


def test_corrections_update_kpis_and_rewrite_only_affected_dates(spark, tmp_path):
    def iso_ts(day):
        return datetime(2024, 1, day).isoformat()

    members = create_df(
        spark, [("t", "target"), ("c", "control")], "customer_id string, arm string"
    )
    first_batch = [
        make_order("a", "t", iso_ts(1)),
        make_order("b", "t", iso_ts(2)),
        make_order("c", "t", iso_ts(3)),
        make_order("d", "t", iso_ts(4), received=9),
    ]
    corrections = [
        make_order("a", "c", "unknown", received=5),
        make_order("b", "t", iso_ts(2), None, received=5),
        make_order("c", "t", iso_ts(3), received=5),
        make_order("d", "t", iso_ts(9), received=5),
    ]
    first_batch = table(spark, "food_orders", first_batch)
    corrections = table(spark, "food_orders", corrections)
    daily_kpis = DailyKpiTable(spark, str(tmp_path))
    daily_kpis.apply(1, first_batch, members)
    rows_before = rows(daily_kpis.read())

    with inject_write_failure("daily/changes/batch=2"), pytest.raises(
        SimulatedWriteFailure
    ):
        daily_kpis.apply(2, corrections, members)
    assert_rows(daily_kpis.read(), rows_before)
    with pytest.raises(ValueError, match="unfinished"):
        daily_kpis.apply(3, first_batch, members)
    for batch_id, records in [(2, corrections), (2, corrections), (3, first_batch)]:
        daily_kpis.apply(batch_id, records, members)

    unaffected = [
        (date(2024, 1, 3), "target", 1, 10.0),
        (date(2024, 1, 4), "target", 1, 10.0),
    ]
    assert_rows(
        daily_kpis.read(),
        [
            (None, "control", 1, 10.0),
            (date(2024, 1, 2), "target", 1, None),
            *unaffected,
        ],
    )
    rewritten = (
        AppendOnlyTable(spark, str(tmp_path / "daily" / "changes"))
        .read()
        .filter("batch > 1")
    )
    assert_rows(
        rewritten.select("order_date"),
        [(None,), (date(2024, 1, 1),), (date(2024, 1, 2),)],
    )
