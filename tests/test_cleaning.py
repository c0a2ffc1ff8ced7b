"""Tests for cleaning a study with minimal shuffling of orders. All IDs and orders are synthetic."""

import pytest
from pyspark.sql import functions as F

from ablens.jobs.cleaning import NOT_DROPPED, clean_study
from ablens.jobs.publication import Publication, read_published
from ablens.plans import pruning
from ablens.plans.scratch import store
from tests.helpers import assert_rows, list_data_files, create_df, settings, watching

# Too small to broadcast thousands of hashed IDs, but large enough for the few dozen that a filter leaves ambiguous.
SMALL_BROADCAST_THRESHOLD = "30000"


def broadcast_threshold(spark, max_bytes):
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": max_bytes})


def test_only_duplicate_orders_are_copied_or_shuffled_as_full_rows(
    spark, as_if_large, tmp_path
):
    # 2,000 orders from 100 customers, with the first 40 orders duplicated. The note column dominates the row size.
    records = spark.range(2_040, numPartitions=2).selectExpr(
        "string(id % 2000) AS order_id",
        "string(id % 100) AS customer_id",
        "'2024-01-05T01:00:00.000Z' AS order_created_at",
        "double(id % 2000) AS order_total_amount",
        "id AS received_at",
        "array_join(transform(sequence(1, 64), part -> sha2(concat(id, '/', part), 256)), '') AS note",
    )
    records = store(records, "records")
    members = create_df(
        spark,
        [(str(i), "ab"[i % 2]) for i in range(100)],
        "customer_id string, arm string",
    )
    with watching(spark) as metrics:
        clean_study(records, members, Publication(spark, str(tmp_path)))

    assert metrics.moved_bytes < 1.5 * sum(
        path.stat().st_size for path in list_data_files(tmp_path / "orders")
    )
    orders = read_published(spark, str(tmp_path), "orders")
    outcomes = orders.groupBy("removed_by", "arm").agg(
        F.count("*"), F.min("received_at")
    )
    expected = [("current", 20, 0), (NOT_DROPPED, 950, 40), ("trimmed", 50, 1_900)]
    assert_rows(
        outcomes,
        [
            (stage, "ab"[i], count, first + i)
            for stage, count, first in expected
            for i in (0, 1)
        ],
    )


@pytest.mark.parametrize(
    "most_bytes, scans", [(SMALL_BROADCAST_THRESHOLD, 5), ("-1", 8)]
)
def test_cleaning_stages_are_not_recomputed(spark, tmp_path, most_bytes, scans):
    # 3,000 customers with one order each, with the first 60 orders duplicated.
    records = spark.range(3_060, numPartitions=2).selectExpr(
        "string(id % 3000) AS order_id",
        "md5(string(id % 3000)) AS customer_id",
        "'2024-01-05T01:00:00.000Z' AS order_created_at",
        "double(id % 3000) AS order_total_amount",
        "id AS received_at",
    )
    members = records.filter("received_at < 3000").selectExpr(
        "customer_id", "string(received_at % 2) AS arm"
    )
    records = store(records, "made-up-records")
    members = store(members, "made-up-members")
    with broadcast_threshold(spark, most_bytes), watching(spark) as metrics:
        stages = clean_study(records, members, Publication(spark, str(tmp_path)))

    assert metrics.scans_of("made-up-records") <= scans
    assert metrics.scans_of("made-up-members") <= 3
    assert metrics.scans_of("/repeated-") == 2
    assert metrics.scans_of("/current-") == 1
    counts = {
        "raw": 1_530,
        "current": 1_500,
        "valid": 1_500,
        "eligible": 1_500,
        "trimmed": 1_425,
    }
    assert_rows(stages.select("stage", "orders"), [*counts.items()] * 2)


def test_stores_each_edge_case_record_once_and_reports_empty_arm(
    spark, as_if_large, tmp_path
):
    timestamp = "2024-01-05T01:00:00Z"
    records = [("copied", "x", timestamp, 1.0, 0)] * 2 + [
        (None, "x", timestamp, 2.0, 0),
        ("no customer", None, timestamp, 4.0, 0),
        ("no time", "x", None, 8.0, 0),
        ("two arms", "y", timestamp, 16.0, 0),
    ]
    ddl = "order_id string, customer_id string, order_created_at string, order_total_amount double, received_at long"
    members = create_df(
        spark, [("x", "a"), ("y", "a"), ("y", "b")], "customer_id string, arm string"
    )
    stages = clean_study(
        create_df(spark, records, ddl),
        members,
        Publication(spark, str(tmp_path)),
        max_share_pct=34,
    )

    assert_rows(
        read_published(spark, str(tmp_path), "orders").select(
            "order_id", "arm", "removed_by"
        ),
        [
            ("copied", "a", NOT_DROPPED),
            ("copied", "a", "current"),
            (None, "a", "current"),
            ("no time", "a", "valid"),
            ("no customer", None, "eligible"),
            ("two arms", None, "eligible"),
        ],
    )
    assert_rows(
        stages.filter("arm = 'b'").select("stage", "members", "revenue"),
        [
            ("raw", 1, 16.0),
            ("current", 1, 16.0),
            ("valid", 1, 16.0),
            ("eligible", 0, 0.0),
            ("trimmed", 0, 0.0),
        ],
    )


def test_label_lookup_scans_once_when_ambiguous_keys_can_be_broadcast(spark):
    pairs = spark.range(3_000).selectExpr(
        "md5(string(nullif(id, 1))) AS key", "string(nullif(id % 3, 0)) AS label"
    )
    facts = store(
        pairs.union(pairs).withColumnRenamed("label", "expected"), "made-up-facts"
    )
    with broadcast_threshold(spark, SMALL_BROADCAST_THRESHOLD), watching(
        spark
    ) as metrics:
        labelled = (
            pruning.LabelLookup(store(pairs, "pairs"), "key", "label")
            .attach(facts)
            .collect()
        )
    assert metrics.scans_of("made-up-facts") == 1
    assert [row.label == row.expected for row in labelled] == [True] * 6_000


@pytest.mark.parametrize("slots, labels", [(1_000, 3), (20, 3), (1, 3), (1_000, 40)])
def test_label_lookup_is_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, slots, labels
):
    monkeypatch.setattr(pruning, "_MAX_SLOTS", slots)
    label_values = [None, "", *map(str, range(2, labels))]
    label_by_key = {
        None: None,
        **{str(i): label_values[i % labels] for i in range(400)},
    }
    facts = list(enumerate([*label_by_key, *label_by_key, *["7"] * 200]))
    lookup = pruning.LabelLookup(
        create_df(spark, label_by_key.items(), "key string, label string"),
        "key",
        "label",
    )
    labelled = lookup.attach(create_df(spark, facts, "id long, key string"))
    assert_rows(labelled, [(row_id, key, label_by_key[key]) for row_id, key in facts])
