"""Tests for operator edge cases and parameters, using synthetic data."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from ablens.operators import bursts, cohorts, households, outliers, profiling, weighting
from tests.helpers import assert_rows, create_df, rows


def test_large_sample_is_exact_and_independent_of_partitioning(spark):
    members = spark.range(3000).selectExpr(
        "id AS customer_id", "string(least(id % 7, 2)) AS arm"
    )
    keys_by_arm = {
        arm: [key for key in range(3000) if min(key % 7, 2) == arm] for arm in range(3)
    }
    expected = [
        (key, str(arm))
        for arm, keys in keys_by_arm.items()
        for key in sorted(
            keys, key=lambda key: hashlib.md5(f"9:{key}".encode()).hexdigest()
        )[:429]
    ]
    assert_rows(cohorts.balance_arms(members.repartition(7), seed=9), expected)
    # The join inflates Spark's size estimate, which makes the sampler use its finest bucket granularity.
    joined = members.join(
        spark.range(10**6).selectExpr("id AS customer_id"), "customer_id"
    )
    assert_rows(cohorts.balance_arms(joined, seed=9), expected)


def test_balancing_drops_strata_missing_from_an_arm(spark):
    cell_sizes = {
        ("a", "x"): 5,
        ("b", "x"): 2,
        ("a", None): 1,
        ("b", None): 4,
        ("a", "y"): 3,
    }
    members = [
        (f"{arm}{city}{i}", arm, city)
        for (arm, city), size in cell_sizes.items()
        for i in range(size)
    ]
    sampled = cohorts.balance_arms(
        create_df(spark, members, "customer_id string, arm string, city string"),
        strata=["city"],
    )
    assert Counter(rows(sampled, "arm", "city")) == {
        ("a", "x"): 2,
        ("b", "x"): 2,
        ("a", None): 1,
        ("b", None): 1,
    }


def test_null_profile_handles_special_column_names_and_counts_only_nulls(spark):
    df = create_df(
        spark,
        [(float("nan"), "", None), (None, None, None)],
        "`a b` double, `a.b` string, `c``d` int",
    )
    assert rows(profiling.null_profile(df)) == [
        ("c`d", 2, 100.0, 2),
        ("a b", 1, 50.0, 2),
        ("a.b", 1, 50.0, 2),
    ]
    assert rows(profiling.null_profile(profiling.to_presence_flags(df))) == rows(
        profiling.null_profile(df)
    )


def test_value_bands_floor_values_to_lower_bound(spark):
    amounts = create_df(
        spark, zip([-0.5, 0.0, 49.99, 50.0, float("nan")]), "amount double"
    )
    expected = [(None, "", 1), (-50, "-50–-1", 1), (0, "0–49", 2), (50, "50–99", 1)]
    assert rows(profiling.value_bands(amounts, width=50)) == expected


def test_clipping_keeps_values_at_exactly_three_standard_deviations(spark):
    amounts = {
        "edge": [0.0] * 17 + [-0.3, 0.3],
        "beyond": [0.0] * 18 + [-0.3, 0.3],
        "single": [7.0],
    }
    facts = create_df(
        spark,
        [(arm, value) for arm in amounts for value in amounts[arm]],
        "arm string, amount double",
    )
    assert_rows(
        outliers.clip_outliers(facts),
        [
            ("edge", 0, 19, 0, -0.3, 0.0, 0.3, 0.1),
            ("beyond", 1, 18, 2, 0.0, 0.0, 0.0, 0.0),
            ("single", 0, 1, 0, 7.0, 7.0, 7.0, None),
        ],
    )


def test_robust_mean_solves_huber_estimating_equation(spark):
    rng = np.random.default_rng(2)
    spends = {
        str(arm): (rng.standard_cauchy(rng.integers(1, 12)) * 5000).astype(int)
        for arm in range(40)
    }
    spends["flat"] = np.array([5, 5, 5, 900])
    buyers = [(arm, int(cents)) for arm in spends for cents in spends[arm]]
    result = outliers.compute_robust_spend(
        create_df(spark, buyers, "arm string, cents long")
    ).collect()
    assert len(result) == len(spends)
    for row in result:
        threshold = 1.345 * 1.4826 * row.mad
        assert np.clip(
            spends[row.arm] / 100 - row.robust_mean, -threshold, threshold
        ).sum() == pytest.approx(0, abs=1e-8)
        assert row.mad > 0 or row.robust_mean == row.median_spend


def test_raked_arms_match_population_marginals(spark):
    members = spark.range(600).selectExpr(
        "string(int(id % 5 < 2)) AS arm",
        "nullif(pmod(hash(id), 2 + id % 5), 0) AS city",
        "id % 3 AS year",
    )
    weighted = weighting.rake_weights(
        members.where("city IS NULL OR city < 3"), ["city", "year"]
    ).toPandas()
    for margin in ("city", "year"):
        population_shares = weighted.groupby(margin, dropna=False).size() / len(
            weighted
        )
        for _, arm_members in weighted.groupby("arm"):
            arm_shares = arm_members.groupby(margin, dropna=False).weight.sum() / len(
                arm_members
            )
            assert arm_shares.to_numpy() == pytest.approx(population_shares.to_numpy())


def test_raking_matches_twenty_iterations_of_pandas_reference(spark):
    members = spark.range(60).selectExpr(
        "id", "id % 2 AS arm", "nullif(hash(id) % 9, 0) AS city", "id % 7 AS year"
    )
    pdf = members.toPandas().fillna(99).assign(weight=1.0)
    for margin in ["city", "year"] * 20:
        target_totals = (
            pdf.groupby(margin).id.transform("size")
            / len(pdf)
            * pdf.groupby("arm").id.transform("size")
        )
        pdf["weight"] *= target_totals / pdf.groupby(["arm", margin]).weight.transform(
            "sum"
        )
    weights = weighting.rake_weights(members, ["city", "year"])
    assert_rows(
        weights.select("id", "weight"), list(zip(pdf.id, pdf.weight, strict=True))
    )


def test_accounts_link_transitively_but_not_across_key_types(spark):
    accounts = [
        ("a", "p1", None),
        ("b", "p1", "d1"),
        ("c", "", "d1"),
        ("d", "", "p1"),
        (None, "p1", "p1"),
    ]
    consumers = create_df(
        spark, accounts, "customer_id string, phone_key string, device_key string"
    )
    members = create_df(
        spark, [("a", "target"), ("c", "control")], "customer_id string, arm string"
    )
    expected = [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 0)]
    assert_rows(households.find_linked_accounts(consumers, members), expected)


def test_burst_allows_thirty_minute_gap_and_requires_two_distinct_order_ids(spark):
    def ts(minutes, micros=0):
        return datetime(2024, 3, 10, 1, 29) + timedelta(
            minutes=minutes, microseconds=micros
        )

    records = [
        ("o1", ts(0)),
        ("o2", ts(30)),
        ("o1", ts(60)),
        ("o3", ts(90, 1)),
        ("o3", ts(95)),
        (None, ts(96)),
    ]
    orders = create_df(
        spark, records, "order_id string, ordered_at timestamp_ntz"
    ).selectExpr("'c' AS customer_id", "*")
    assert rows(bursts.find_order_bursts(orders)) == [("c", ts(0), ts(60), 2)]
