"""Compare queries that have no exact SQL equivalent with brute-force results, within their stated error bounds."""

import math

import numpy as np
import pytest

from ablens.inference.bootstrap import bootstrap_lift
from ablens.inference.significance import mean_test, with_q_values
from ablens.queries import inference, profiling, segments
from ablens.queries.tables import COUPON
from tests.helpers import (
    assert_rows,
    create_df,
    rows,
    select,
    settings,
    student_t_p_value,
)


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, data_dirs):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return data_dirs[request.param]


def welch_t_test(target, control):
    se_squared = [values.var(ddof=1) / len(values) for values in (target, control)]
    diff = target.mean() - control.mean()
    t = diff / math.sqrt(sum(se_squared))
    dof = sum(se_squared) ** 2 / (
        se_squared[0] ** 2 / (len(target) - 1) + se_squared[1] ** 2 / (len(control) - 1)
    )
    return (
        len(target),
        len(control),
        float(diff),
        float(t),
        float(dof),
        float(student_t_p_value(t, dof)),
    )


def split_by_arm(df, column):
    return [
        df[df.arm == arm][column].dropna().to_numpy(float)
        for arm in ("target", "control")
    ]


def q_value(p, p_values):
    return min(
        cutoff * len(p_values) / sum(x <= cutoff for x in p_values)
        for cutoff in p_values
        if cutoff >= p
    )


def is_within_rank_tolerance(value, quantile, sorted_values):
    rank = math.ceil(quantile * len(sorted_values))
    tolerance = len(sorted_values) // 10_000 + 1
    return value in sorted_values[max(rank - 1 - tolerance, 0) : rank + tolerance]


def test_buyer_means(spark, data_dir):
    buyers = select(data_dir, "SELECT * FROM buyers")
    expected = [
        (metric, *welch_t_test(*split_by_arm(buyers, metric)))
        for metric in ("orders", "revenue")
    ]
    assert_rows(inference.buyer_mean_test(spark, data_dir), expected)


def test_repeat_rates(spark, data_dir):
    target, control = (
        orders > 1
        for orders in split_by_arm(select(data_dir, "SELECT * FROM buyers"), "orders")
    )
    diff = target.mean() - control.mean()
    z = diff / math.sqrt(
        np.r_[target, control].var() * (1 / len(target) + 1 / len(control))
    )
    expected = (
        len(target),
        len(control),
        target.sum(),
        control.sum(),
        diff,
        z,
        math.erfc(abs(z) / math.sqrt(2)),
    )
    assert_rows(inference.repeat_rate_test(spark, data_dir), [expected])


def test_t_test_is_undefined_for_zero_variance_or_single_buyer(spark):
    buyers = [("target", 2, 0.1)] * 7 + [("control", 1, 0.3), ("control", 1, None)]
    result = mean_test(
        create_df(spark, buyers, "arm string, orders long, revenue double"), COUPON
    )
    assert_rows(
        result,
        [
            ("orders", 7, 2, 1.0, None, None, None),
            ("revenue", 7, 1, -0.2, None, None, None),
        ],
    )


def test_district_lift_significance(spark, data_dir):
    spends = select(
        data_dir,
        "SELECT district, arm, customer_id, sum(money) AS spend FROM facts GROUP BY ALL",
    )
    tests = {}
    for district, group in spends.groupby("district"):
        arms = split_by_arm(group, "spend")
        if min(map(len, arms)) > 1 and max(map(np.ptp, arms)) > 0:
            tests[district] = welch_t_test(*arms)
    p_values = [test[-1] for test in tests.values()]
    expected = [
        (district, *test[:4], test[-1], q_value(test[-1], p_values))
        for district, test in tests.items()
    ]
    assert expected
    assert_rows(inference.district_lift_tests(spark, data_dir), expected)


def test_equal_p_values_get_equal_q_values(spark):
    p_values = [0.0, 0.0, 1e-300, 0.01, 0.01, 0.010001, 0.04, 0.5, 1.0, 1.0]
    assert_rows(
        with_q_values(create_df(spark, zip(p_values), "p_value double")),
        [(p, q_value(p, p_values)) for p in p_values],
    )


def test_bootstrap_matches_naive_member_resampling(spark, data_dir):
    target, control = split_by_arm(select(data_dir, "SELECT * FROM history"), "spend")
    rng = np.random.default_rng(0)
    diffs = np.subtract(
        *[rng.choice(arm, (5000, len(arm))).mean(axis=1) for arm in (target, control)]
    )
    std_error = math.sqrt(target.var() / len(target) + control.var() / len(control))
    result = inference.bootstrap_revenue_lift(spark, data_dir).first()
    assert result.diff == pytest.approx(target.mean() - control.mean())
    assert result.std_error == pytest.approx(std_error, rel=0.1)
    assert 0.01 < np.mean(diffs < result.ci_low) < 0.05
    assert 0.01 < np.mean(diffs > result.ci_high) < 0.05
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert inference.bootstrap_revenue_lift(spark, data_dir).first() == result


def test_bootstrap_requires_both_arms(spark):
    assert rows(
        bootstrap_lift(
            create_df(spark, [("target", 5)], "arm string, cents long"), COUPON
        )
    ) == [(None,) * 4]


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_amount_summary(spark, data_dirs, tables):
    amounts = sorted(
        select(data_dirs[tables], "SELECT amount FROM facts").amount.dropna()
    )
    summary = profiling.amount_summary(spark, data_dirs[tables]).first()
    assert (summary.min_value, summary.max_value) == (amounts[0], amounts[-1])
    assert summary.mean_value == pytest.approx(np.mean(amounts), rel=1e-12)
    assert is_within_rank_tolerance(
        summary.p50, 0.5, amounts
    ) and is_within_rank_tolerance(summary.p95, 0.95, amounts)


def test_district_quantiles(spark, data_dir):
    query = "SELECT district, arm, list(amount ORDER BY amount) FROM facts WHERE amount IS NOT NULL GROUP BY ALL"
    amounts = {
        (district, arm): list(values)
        for district, arm, values in select(data_dir, query).to_numpy()
    }
    actual = rows(profiling.approx_district_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for district, arm, count, p50, p95 in actual:
        group = amounts[district, arm]
        assert (
            count == len(group)
            and is_within_rank_tolerance(p50, 0.5, group)
            and is_within_rank_tolerance(p95, 0.95, group)
        )


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_distinct_buyer_counts_from_stored_sketches(spark, data_dirs, tables):
    query = """
        SELECT district, arm, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['all', strftime(order_date, '%Y-%m')]) AS period FROM facts)
        WHERE ordered_at IS NOT NULL
        GROUP BY ALL
    """
    exact = {
        tuple(row[:3]): row[3:] for row in select(data_dirs[tables], query).to_numpy()
    }
    actual = rows(segments.approx_segment_users(spark, data_dirs[tables]))
    assert len(actual) == len(exact)
    for *key, row_count, users in actual:
        assert row_count == exact[tuple(key)][0]
        assert users == pytest.approx(exact[tuple(key)][1], rel=0.03, abs=1)


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_heavy_hitters_are_within_error_bounds(spark, data_dirs, tables):
    records = select(
        data_dirs[tables],
        "SELECT customer_id, merchant_id, delivery_address_district FROM food_orders",
    )
    total = len(records)
    exact = {
        (column, key): count
        for column in records
        for key, count in records[column].value_counts().items()
    }
    actual = rows(profiling.dominant_keys(spark, data_dirs[tables]))
    assert {row[:2] for row in actual} >= {
        key for key, count in exact.items() if count >= 0.005 * total
    }
    for column, key, count, total_rows in actual:
        assert total_rows == total
        assert exact[column, key] >= 0.004 * total
        assert abs(count - exact[column, key]) <= 0.001 * total
