"""Tests that the distributed primitives match reference implementations and avoid partition skew from hot keys."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id

from ablens.plans.components import connected_components
from ablens.plans.joins import (
    with_join_hint,
    join_groups,
    lookup_join,
    many_to_many_join,
)
from ablens.plans.ranks import (
    compute_exact_percentiles,
    value_counts,
    with_running_min,
    with_running_sum,
)
from ablens.plans.scratch import materialize, new_scratch_dir, get_shared_root
from ablens.plans.sequences import with_previous_time
from ablens.plans.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from tests.helpers import assert_rows, get_final_plan, create_df, rows, settings


@pytest.fixture
def uncoalesced(spark, as_if_large):
    """Use 32 shuffle partitions with AQE disabled, so that partition sizes reflect the key distribution."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        HOT_KEY_ROWS_CONF: "1000",
    }
    with settings(spark, conf):
        yield


def largest_share(df):
    sizes = [
        size
        for _, size in df.withColumn("part", spark_partition_id())
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key):
    return spark.range(0, 30_000, numPartitions=32).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 2000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [lookup_join, many_to_many_join])
def test_salted_joins_match_unsalted_join(spark, as_if_large, join, how):
    left_keys = [1] * 30 + [2] * 8 + [3, 3, 4, 5] + [6] * 9 + [None] * 7
    right_keys = [1] + [2] * 6 + [3] * 25 + [4, 4] + [7] * 9 + [None] * 7
    left = create_df(spark, enumerate(left_keys), "row_no int, key long").repartition(5)
    right = create_df(spark, enumerate(right_keys), "value int, key int").repartition(3)
    columns = ["key", "row_no", "value"]
    assert_rows(
        rows(join(left, right, ["key"], how), *columns),
        rows(left.join(right, "key", how), *columns),
    )


def test_null_safe_joins_match_null_keys(spark, as_if_large):
    left = create_df(spark, zip([None] * 9 + ["a", "b"]), "key string")
    right = create_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    expected = [(None, 1)] * 9 + [("a", 2)]
    assert_rows(join_groups(left, right, ["key"]), expected)
    assert_rows(lookup_join(left, right, ["key"], match_nulls=True), expected)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="inner and left"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, uncoalesced, hot):
    facts = make_skewed_df(spark, hot)
    lookup = spark.range(2000).selectExpr("id AS key", "-id AS value")
    assert len(find_hot_keys(facts, ["key"]).hashes) == 1
    assert largest_share(facts.join(lookup, "key", "left")) > 0.33
    assert largest_share(lookup_join(facts, lookup, ["key"], "left")) < 0.1


def test_hot_key_detection_has_no_key_limit(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert (
            len(
                find_hot_keys(
                    spark.range(12_000).selectExpr("id div 10 AS key"), ["key"]
                ).hashes
            )
            == 1200
        )


def test_many_to_many_join_mitigates_right_side_skew(spark, uncoalesced):
    keys = spark.range(2000).selectExpr("id AS key")
    assert (
        largest_share(
            many_to_many_join(keys, make_skewed_df(spark, "7"), ["key"], "left")
        )
        < 0.1
    )


def test_many_to_many_join_mitigates_skew_from_fan_out(spark, uncoalesced):
    left = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "id", "IF(id % 50 = 0, -1, id) AS key"
    )
    right = left.withColumnRenamed("id", "partner")
    assert not find_hot_keys(left, ["key"])
    assert largest_share(left.join(right, "key")) > 0.9
    joined = many_to_many_join(left, right, ["key"], "left")
    assert largest_share(joined) < 0.1
    assert joined.count() == 600 * 600 + 29_400


def test_salted_join_is_correct_after_shuffle_output_loss(spark, uncoalesced):
    facts = make_skewed_df(spark, "7").repartition(9, "id")
    lookup = spark.range(2000).selectExpr("id AS key")
    joined = lookup_join(facts, lookup, ["key"]).select("id").rdd
    first_half = spark.sparkContext.runJob(joined, list, list(range(16)))
    # Simulate executor loss by unregistering all shuffle output.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(joined, list, list(range(16, 32)))
    assert sorted(row.id for row in first_half + second_half) == list(range(30_000))


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [
        ("9000", "BroadcastHashJoin"),
        ("2000", "ShuffledHashJoin"),
        ("500", "SortMergeJoin"),
    ],
)
def test_lookup_size_determines_join_strategy(spark, limit, strategy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert strategy in get_final_plan(
            spark.range(5000).join(with_join_hint(spark.range(1000)), "id")
        )


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 8) for _ in range(700)],
        "tied": [
            rng.choice([0.0, 0.0, 0.0, 1000.01, 1000.02, 1e18]) for _ in range(300)
        ],
        None: [5.0],
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    counts = value_counts(
        create_df(spark, records, "name string, x double"), "x", ["name"]
    )
    expected = [
        (group, percent, sorted(values)[math.ceil(percent * len(values) / 100) - 1])
        for group, values in groups.items()
        for percent in range(1, 101)
    ]
    assert sorted(
        rows(compute_exact_percentiles(counts, range(1, 101), ["name"])), key=repr
    ) == sorted(expected, key=repr)


def test_running_aggregates_match_global_window(spark):
    df = spark.range(500).selectExpr(
        "id", "pow(hash(id) % 40, 3) AS position", "hash(id, 1) % 100 AS x"
    )
    sort_key, value = col("position"), col("x")
    bucketed = with_running_min(
        with_running_sum(df, "total", value, sort_key), "low", value, sort_key
    )
    global_window = Window.orderBy(sort_key)
    expected = rows(
        df, "id", F.sum(value).over(global_window), F.min(value).over(global_window)
    )
    assert_rows(rows(bucketed, "id", "total", "low"), expected)


def test_previous_time_matches_window_lag(spark):
    rng = random.Random(5)
    start = datetime(2024, 3, 10)
    timestamps = [
        None,
        *[start + timedelta(seconds=rng.randrange(9000)) for _ in range(150)],
        *[start] * 40,
    ]
    records = [
        (rng.choice("aab"), rng.choice(timestamps), rng.choice([None, "x", "y"]))
        for _ in range(600)
    ]
    df = create_df(
        spark, records, "key string, moment timestamp_ntz, name string"
    ).repartition(6)
    expected_lag = lag("moment").over(
        Window.partitionBy("key").orderBy("moment", "name")
    )
    assert_rows(
        with_previous_time(df, "key", "moment", ["name"]), rows(df, "*", expected_lag)
    )


@pytest.mark.parametrize(
    "seconds", ["id", "0", "NULL"], ids=["busy", "copies", "untimed"]
)
def test_previous_time_spreads_hot_key_across_partitions(spark, uncoalesced, seconds):
    timestamp_expr = (
        f"TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, 0, {seconds}) AS moment"
    )
    df = materialize(
        spark.range(0, 30_000, numPartitions=32).selectExpr(
            "'guest' AS key", timestamp_expr
        )
    )
    result = with_previous_time(df, "key", "moment", [])
    partition_sizes = (
        result.groupBy(spark_partition_id())
        .agg(count("*"), F.max("previous_at"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 6000


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_match_in_memory_reference(spark, edges_per_task):
    rng = random.Random(8)
    path_edges = [(node, node + 1) for node in range(80)]
    star_edges = [(node, 150) for node in range(100, 150)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    edges = path_edges + star_edges + random_edges + path_edges[:3]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        expected.update(dict.fromkeys(merged := expected[a] | expected[b], merged))

    actual = defaultdict(list)
    for node, component in rows(
        connected_components(create_df(spark, edges, "a long, b long"), edges_per_task)
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "step")
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_checkpoint_dir_is_required_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=stub_context, conf={}))
