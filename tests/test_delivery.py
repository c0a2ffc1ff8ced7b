"""Tests for jobs that process raw deliveries and registers. All files, including corrupt ones, are synthetic."""

import json
import random

import pytest

from ablens import cli
from ablens.jobs.cleaning import NOT_DROPPED
from ablens.jobs.publication import read_published
from ablens.jobs.register_history import merge_register, build_profile_versions
from ablens.queries import jobs
from ablens.queries.tables import Tables
from ablens.sources.batch_table import AppendOnlyTable
from ablens.sources.schemas import CONSUMER_SCHEMA
from tests.helpers import (
    SimulatedWriteFailure,
    assert_rows,
    create_df,
    rows,
    inject_write_failure,
    table,
)
from tests.samples import make_line_rows, make_tar_gz, write_gzip


def test_audit_reports_every_input_file(spark, as_if_large, tmp_path):
    header = ",".join(CONSUMER_SCHEMA.names)
    reversed_header = ",".join(CONSUMER_SCHEMA.names[::-1])
    write_gzip(
        tmp_path / "orders" / "a b+%.gz",
        ['{"order_total_amount": "x"}', "", "[]", "{}{}", '{"cut', "{}"],
    )
    write_gzip(tmp_path / "orders" / "_late" / "c.gz", ["{}", "504"])
    write_gzip(
        tmp_path / "consumers" / "a.gz",
        [f"{header}\r", 'a,"Zé, ""Jr""",,,,,\r', " \r", "short\r", "short"],
    )
    write_gzip(tmp_path / "consumers" / ".b.gz", [reversed_header, ",,,,,,"])
    (tmp_path / "restaurants").mkdir()
    (tmp_path / "restaurants" / "empty.csv").touch()
    archives = {
        "_hidden": make_tar_gz(
            {"a.csv": "customer_id,is_target\r\na,target\r\n\r\nb\r\n"}
        ),
        "swapped": make_tar_gz({"a.csv": "is_target,customer_id"}),
        "spaced": make_tar_gz({"a.csv": "customer_id, is_target\na,b"}),
        "blank": make_tar_gz({"a.csv": ""}),
        "notes": make_tar_gz({"notes.txt": ""}),
        "zero": b"",
    }
    (tmp_path / "assignments").mkdir()
    for name, content in archives.items():
        (tmp_path / "assignments" / name).write_bytes(content)

    path_options = ("orders", "assignments", "consumers", "restaurants", "output")
    cli.main(
        ["audit", *[f"--{name}={tmp_path / name}" for name in path_options]], spark
    )
    report = rows(read_published(spark, f"{tmp_path}/output", "files").drop("source"))
    assert {
        path.removeprefix(f"file:{tmp_path}/"): findings for path, *findings in report
    } == {
        "orders/a b+%.gz": ["ok", None, 5, 3],
        "orders/_late/c.gz": ["ok", None, 2, 1],
        "consumers/a.gz": ["ok", header, 3, 2],
        "consumers/.b.gz": ["reordered", reversed_header, 1, 0],
        "restaurants/empty.csv": ["wrong_header", None, 0, 0],
        "assignments/_hidden": ["ok", "customer_id,is_target", 2, 1],
        "assignments/swapped": ["reordered", "is_target,customer_id", 0, 0],
        "assignments/spaced": ["wrong_header", "customer_id, is_target", 1, 0],
        "assignments/blank": ["wrong_header", None, 0, 0],
        "assignments/notes": ["no_csv", None, 0, 0],
        "assignments/zero": ["unreadable", None, 0, 0],
    }


def test_every_field_is_preserved_and_profiled(spark, tmp_path):
    write_gzip(
        tmp_path / "orders.gz",
        [
            '{"customer_id": "a", "basket": [{"dish": null}, {"dish": ""}, 3], '
            '"tip": 1, "tip": null, "geo": {"lat": 1}}',
            '{"customer_id": "both", "basket": [], "geo.lat": 2}',
            '{"customer_id": "stranger", "new": {"deep": [[{"key": 1}]]}}',
            '{"cut": 1',
        ],
    )
    (tmp_path / "arms").write_bytes(
        make_tar_gz({"a.csv": "customer_id,is_target\na,t\na,t\nboth,t\nboth,c"})
    )
    output = f"{tmp_path}/output"
    input_args = [f"--orders={tmp_path}/orders.gz", f"--assignments={tmp_path}/arms"]
    cli.main(["fields", *input_args, f"--output={output}"], spark)

    missing = {
        "customer_id": 0,
        "basket": 0,
        "basket.dish": 2,
        "tip": 3,
        "geo": 2,
        "geo.lat": 0,
    }
    missing |= dict.fromkeys(["new", "new.deep", "new.deep.key"], 3)
    expected = [
        (path, count, round(100 * count / 3, 2), 3) for path, count in missing.items()
    ]
    assert_rows(read_published(spark, output, "field_profile"), expected)
    stored = (
        read_published(spark, output, "orders")
        .where("arm = 'c'")
        .selectExpr("to_json(fields)")
    )
    assert json.loads(stored.first()[0]) == {
        "customer_id": "both",
        "basket": [],
        "geo.lat": 2,
    }
    assert (
        "geo: OBJECT<lat: BIGINT>"
        in read_published(spark, output, "export_schema").first()[0]
    )


def test_register_merge_maps_columns_by_header_and_recovers_from_write_failure(
    spark, tmp_path
):
    consumers = table(
        spark, "consumers", [{"customer_id": "a", "active": True, "home_city": "X"}]
    )
    first_batch = make_line_rows(
        [
            "home_city,customer_id,active",
            "X,a,TRUE",
            '"Y, Z",a,true,extra',
            "",
            "nobody",
        ]
    )
    second_batch = make_line_rows(["customer_id", "a", "b"])
    second_batch = [
        {**line, "file_name": "2", "line_id": line["line_id"] + 10}
        for line in second_batch
    ]
    merge_register(
        consumers, table(spark, "consumer_csv_lines", first_batch), str(tmp_path)
    )

    lines = table(spark, "consumer_csv_lines", first_batch + second_batch)
    with inject_write_failure("history"), pytest.raises(SimulatedWriteFailure):
        merge_register(consumers, lines, str(tmp_path))
    assert AppendOnlyTable(spark, f"{tmp_path}/history").read().count() == 2
    merged = merge_register(consumers, lines, str(tmp_path))
    assert rows(merged.quarantine, "line_text") == [("nobody",)]
    assert sorted(rows(merged.history.drop("phone_key", "device_key"))) == [
        ("a", 1, True, "X", None, 3),
        ("a", 2, True, "Y, Z", 3, 12),
        ("a", 3, None, None, 12, None),
        ("b", 1, None, None, 13, None),
    ]


def test_profile_versions_are_independent_of_block_boundaries(spark):
    rng = random.Random(0)
    updates = [
        (line_id, rng.choice("aab"), rng.choice([True, None, None]), *[None] * 3)
        for line_id in range(-30, 200)
    ]
    tracked_ddl = (
        "active boolean, home_city string, phone_key string, device_key string"
    )
    updates = create_df(
        spark, updates, f"line_id long, customer_id string, {tracked_ddl}"
    )
    consumers = table(spark, "consumers", [{"customer_id": "a"}, {"customer_id": "c"}])
    assert_rows(
        build_profile_versions(consumers, updates, block_lines=4),
        rows(build_profile_versions(consumers, updates)),
    )


def test_cleaning_rerun_stores_every_record_once(spark, data_dirs, tmp_path):
    jobs.cleaned_coupon_study(spark, data_dirs["sf0.001"], str(tmp_path))
    stages = jobs.cleaned_coupon_study(spark, data_dirs["awkward"], str(tmp_path))
    orders = read_published(spark, f"{tmp_path}/cleaned_study", "orders")
    assert_rows(
        orders.drop("arm", "removed_by"),
        rows(Tables(spark, data_dirs["awkward"]).read("food_orders")),
    )
    retained_counts = (
        orders.where(orders.removed_by == NOT_DROPPED).groupBy("arm").count()
    )
    assert_rows(
        retained_counts,
        rows(stages.where("stage = 'trimmed' AND orders > 0"), "arm", "orders"),
    )


def test_next_campaign_publishes_assignments_and_balance_report(
    spark, data_dirs, tmp_path
):
    assignments = jobs.next_campaign_assignment(
        spark, data_dirs["sf0.001"], str(tmp_path)
    ).toPandas()
    published = spark.read.csv(f"{tmp_path}/next_campaign/assignments", header=True)
    assert_rows(
        rows(published, "customer_id", "is_target"),
        list(zip(assignments.customer_id, assignments.arm, strict=True)),
    )
    balance = [
        (arm, group.group_id.nunique(), len(group), int(group.past_orders.sum()))
        for arm, group in assignments.groupby("arm")
    ]
    assert_rows(read_published(spark, f"{tmp_path}/next_campaign", "balance"), balance)
