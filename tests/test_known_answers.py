"""Known-answer tests on synthetic experiments, using hand calculations, injected effects and simulation."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr, lit

from ablens.inference import (
    diagnostics,
    interference,
    lift,
    monitoring,
    planning,
    significance,
)
from ablens.operators import baskets, buyers, outliers, quality, retention, segments
from ablens.queries.tables import COUPON
from tests.helpers import assert_rows, create_df, rows


def campaign_timestamp(day_offset):
    return datetime(2024, 1, 1, 12) + timedelta(days=day_offset)


def make_orders_df(spark, purchases):
    """Build an orders DataFrame from (customer ID, campaign day, amount) tuples."""
    records = [
        (str(i), customer_id, campaign_timestamp(day), amount)
        for i, (customer_id, day, amount) in enumerate(purchases)
    ]
    return create_df(
        spark,
        records,
        "order_id string, customer_id string, ordered_at timestamp_ntz, amount double",
    )


def make_assignments_df(spark, **arms):
    return create_df(
        spark,
        [(customer_id, arm) for arm in arms for customer_id in arms[arm]],
        "customer_id string, arm string",
    )


@pytest.fixture(scope="module")
def small(spark):
    """Return orders and assignments with campaign spend of 60, 30, 0 (target a, b, c) and 30, 0, 0 (control x, y, z)."""
    pre_period = [("a", -7, 20.0), ("x", -7, 10.0)]
    post_period = [
        ("a", 0, 10.0),
        ("a", 2, 20.0),
        ("a", 8, 30.0),
        ("b", 2, 30.0),
        ("x", 0, 30.0),
    ]
    orders = make_orders_df(spark, pre_period + post_period).withColumn(
        "platform", expr("IF(amount = 30, 'IOS', NULL)")
    )
    return orders, make_assignments_df(spark, target="abc", control="xyz")


@pytest.fixture(scope="module")
def history(small):
    return COUPON.history(*small)


def test_capped_adjusted_and_quantile_lift(history):
    # The cap is the fifth of six sorted spends (30), giving 30, 30, 0 vs. 30, 0, 0, each with variance 300.
    std_error = math.sqrt(200)
    capped = (
        30.0,
        3,
        3,
        20.0,
        10.0,
        10.0,
        std_error,
        10 - 1.96 * std_error,
        10 + 1.96 * std_error,
        30.0,
    )
    assert_rows(lift.capped_lift(history, COUPON, percent=80), [capped])
    # Mean pre-period spend differs by 10/3, and the regression slope on pre-period spend is 900 / 350.
    adjusted = [
        ("raw", 0.0, 20.0),
        ("change", 1.0, 20 - 10 / 3),
        ("adjusted", 18 / 7, 20 - 60 / 7),
    ]
    assert_rows(lift.adjusted_lift(history, COUPON).drop("std_error"), adjusted)
    quantiles = lift.quantile_lift(history, COUPON).filter("percentile IN (33, 34, 67)")
    assert_rows(
        quantiles, [(33, 0.0, 0.0, 0.0), (34, 30.0, 0.0, 30.0), (67, 60.0, 30.0, 30.0)]
    )


def test_break_even_reports_uncapped_and_capped_estimates(history):
    # Incremental revenue is 60 (30 when capped), with a 10% margin and two redeemers.
    result = planning.break_even(history, COUPON, margins_pct=[10], cap_percent=80)
    metrics = result.select(
        "redeemers",
        "extra_profit",
        "break_even",
        "break_even_high",
        "cap",
        "capped_break_even",
    )
    assert_rows(metrics, [(2, 6.0, 3.0, 3 + 1.96 * 3, 30.0, 1.5)])


def test_rank_sum_and_ticket_ratio_statistics(spark, history):
    # Of the nine pairs, a wins three, b wins two and ties one, and c ties two. The tie-corrected variance is 4.5.
    assert_rows(
        significance.rank_test(history, COUPON),
        [(3, 3, 6.5, 6.5 / 9, 2 / math.sqrt(4.5))],
    )
    # The residuals are 15, -15 for target (ratio 15) and 2, -2 for control (ratio 10).
    totals = [
        ("target", 1, 3000),
        ("target", 3, 3000),
        ("control", 1, 1200),
        ("control", 1, 800),
    ]
    result = significance.ticket_ratio_test(
        create_df(spark, totals, "arm string, orders long, cents long"), COUPON
    )
    std_error = math.sqrt(450 / (2 * 2**2) + 8 / 2)
    assert_rows(result, [(15.0, 10.0, 5.0, std_error, 5 / std_error)])


def test_pre_period_covariate_balance(spark, history):
    accounts = [
        (customer_id, campaign_timestamp(-age), True, None)
        for customer_id, age in zip("abxy", (10, 30, 20, 60), strict=True)
    ]
    consumers = create_df(
        spark,
        accounts,
        "customer_id string, created_at timestamp_ntz, active boolean, home_city string",
    )
    assert_rows(
        diagnostics.check_covariate_balance(history, consumers, COUPON),
        [
            ("prior_orders", 3, 3, 1 / 3, 1 / 3, 0.0),
            ("prior_spend", 3, 3, 20 / 3, 10 / 3, 10 / 3 / math.sqrt(250 / 3)),
            ("account_days", 2, 2, 20.0, 40.0, -20 / math.sqrt(500)),
        ],
    )


def test_buyer_acquisition_and_retention_metrics(small):
    def get_target_rows(report_fn, *columns):
        return sorted(rows(report_fn(*small).filter("arm = 'target'"), *columns))

    cumulative = get_target_rows(
        retention.cumulative_results,
        "order_date",
        "cum_users",
        "cum_orders",
        "cum_revenue",
    )
    assert [row[1:] for row in cumulative] == [(1, 1, 20)] * 7 + [(1, 2, 30)] * 2 + [
        (2, 4, 80)
    ] * 6 + [(2, 5, 110)]
    rolling = get_target_rows(
        retention.rolling_active_users,
        "order_date",
        "users_1d",
        "users_7d",
        "users_28d",
    )
    assert [row[1:] for row in rolling] == [(1, 1, 1), (1, 1, 1), (2, 2, 2), (1, 2, 2)]
    cohorts = [
        *((date(2023, 12, 25), week, 1.0) for week in range(3)),
        (date(2024, 1, 1), 0, 1.0),
    ]
    assert (
        get_target_rows(
            retention.weekly_retention, "cohort_week", "week_no", "retention"
        )
        == cohorts
    )
    # Customer b is censored after six days, and customer a reorders after seven.
    survival = get_target_rows(
        retention.second_order_survival,
        "wait_days",
        "at_risk",
        "reordered",
        "censored",
        "survival",
    )
    assert survival == [(6, 2, 0, 1, 1.0), (7, 1, 1, 0, 0.0)]


def test_segment_kpis_cube_and_rfm_scores(small):
    orders, members = small
    by_platform = [("IOS", "target", 2, 2, 60.0), (None, "target", 1, 3, 50.0)]
    by_platform += [("IOS", "control", 1, 1, 30.0), (None, "control", 1, 1, 10.0)]
    columns = ["platform", "arm", "users", "orders", "revenue"]
    assert_rows(
        segments.compute_segment_kpis(orders, members).select(columns), by_platform
    )

    subtotals = [("", None, None, 3, 7, 150.0)]
    subtotals += [
        ("arm", None, "target", 2, 5, 110.0),
        ("arm", None, "control", 1, 2, 40.0),
    ]
    subtotals += [
        ("platform", "IOS", None, 3, 3, 90.0),
        ("platform", None, None, 2, 4, 60.0),
    ]
    cube = segments.build_kpi_cube(orders, members, ["platform"]).select(
        "grouped_by", *columns
    )
    assert_rows(cube, subtotals + [("arm,platform", *row) for row in by_platform])

    scores = buyers.compute_rfm_segments(orders, members).drop(
        "arm", "last_date", "orders", "revenue"
    )
    assert_rows(scores, [("a", 4, 4, 4), ("b", 2, 1, 1), ("x", 1, 2, 2)])


def test_basket_kpis_assignment_audit_and_robust_mean(spark):
    basket_items = [[(2, 5.0), (0, 9.0)], [(1, 8.0)]]
    schema = "customer_id string, basket array<struct<quantity int, unit_price double>>"
    orders = create_df(
        spark, [("a", basket) for basket in [*basket_items, [], None]], schema
    )
    assert rows(
        baskets.compute_basket_kpis(orders, make_assignments_df(spark, target="a"))
    ) == [("target", 2, 1.5, 6.0, 50.0)]

    assignments = [
        ("a", "t"),
        ("a", "c"),
        ("b", "t"),
        ("b", "t"),
        ("c", None),
        ("d", "t"),
        ("e", "t"),
        (None, "t"),
    ]
    consumers = create_df(spark, zip("abce"), "customer_id string")
    issues = quality.audit_assignments(
        create_df(spark, assignments, "customer_id string, arm string"), consumers
    )
    expected = [
        ("a", "several_arms", 2),
        ("b", "repeated", 2),
        ("c", "no_arm", 1),
        ("d", "not_registered", 1),
    ]
    assert_rows(issues, [*expected, (None, "no_customer", 1)])

    # The clipped residuals sum to zero across the gap between the two pairs; the root nearest the median is used.
    bimodal_spend = create_df(
        spark,
        [("t", cents) for cents in (0, 100, 10_000, 10_100)],
        "arm string, cents long",
    )
    assert_rows(
        outliers.compute_robust_spend(bimodal_spend), [("t", 4, 1.0, 1.0, 2.994097)]
    )


def test_constant_effect_shows_no_decline_in_partial_final_week(spark):
    # Each day of the week has its own buyers: two in target and one in control.
    ids_by_arm = {
        arm: [f"{arm}{i}" for i in range(20)] for arm in ("target", "control")
    }
    id_offsets = [("target", 0), ("target", 7), ("control", 0)]
    purchases = [
        (f"{arm}{offset + day % 7}", day, 1.0)
        for day in range(25)
        for arm, offset in id_offsets
    ]
    result = monitoring.weekly_lift(
        make_orders_df(spark, purchases),
        make_assignments_df(spark, **ids_by_arm),
        COUPON,
    )
    expected = [
        *((week, 7, True, 0.35, 0.0) for week in range(3)),
        (3, 4, False, 0.2, None),
    ]
    assert_rows(
        result.select("week_no", "days_observed", "is_complete", "diff", "change"),
        expected,
        ordered=True,
    )


def test_flags_only_city_with_sample_ratio_mismatch(spark):
    members = spark.range(20_000).selectExpr(
        "id % 40 AS city",
        "IF(id div 40 % 100 < IF(id % 40 = 7, 70, 48 + id % 5), 'target', 'control') AS arm",
    )
    assert rows(
        diagnostics.check_sample_ratio(members, COUPON, ["city"]).filter("mismatch"),
        "segment",
    ) == [("7",)]


def test_aa_false_positive_rate_is_about_five_percent(spark):
    control = spark.range(1000).selectExpr(
        "id AS customer_id", "'control' AS arm", "id % 3 AS orders"
    )
    assert (
        30
        <= significance.aa_split_test(control, COUPON, splits=1000)
        .filter("false_alarm")
        .count()
        <= 70
    )


def test_always_valid_p_values_control_false_positives_and_retain_power(spark):
    rng = np.random.default_rng(0)
    arm_size = 5000
    n_days = 60
    n_runs = 400

    def simulate_conversions(daily_rate):
        return np.bincount(rng.geometric(daily_rate, arm_size), minlength=n_days + 1)[
            1 : n_days + 1
        ].tolist()

    simulated = [
        (rate, run, day, *counts)
        for rate in (0.01, 0.0125)
        for run in range(n_runs)
        for day, counts in enumerate(
            zip(simulate_conversions(rate), simulate_conversions(0.01), strict=True)
        )
    ]
    daily_conversions = create_df(
        spark, simulated, "rate double, run int, day_no int, target long, control long"
    )
    members = spark.range(2 * arm_size).selectExpr(
        "IF(id % 2 = 0, 'target', 'control') AS arm"
    )
    result = monitoring.always_valid_p_values(
        daily_conversions, members, COUPON, by=["rate", "run"]
    )
    rejection_rates = dict(
        rows(
            result.filter("p_value < 0.05")
            .groupBy("rate")
            .agg(count_distinct("run") / n_runs)
        )
    )
    assert rejection_rates.get(0.01, 0) <= 0.05 and rejection_rates[0.0125] >= 0.95
    assert (
        result.filter("rate = 0.01 AND abs(diff) > 1.96 * std_error")
        .select("run")
        .distinct()
        .count()
        > 0.2 * n_runs
    )


def test_planned_sample_size_achieves_80_percent_power(spark):
    history = spark.range(4000).selectExpr(
        "IF(id < 2000, 'target', 'control') AS arm", "int(id % 5 < 2) AS row_count"
    )
    plan = planning.power_analysis(
        history.withColumn("cents", lit(0)), COUPON, lift=0.05, power=0.8
    )
    arm_size = plan.filter("metric = 'conversion'").first().members_per_arm
    target, control = (
        np.random.default_rng(0).binomial(arm_size, [[0.42], [0.4]], (2, 20_000))
        / arm_size
    )
    z_stats = (target - control) / np.sqrt(
        (target * (1 - target) + control * (1 - control)) / arm_size
    )
    assert np.mean(z_stats > 1.96) == pytest.approx(0.8, abs=0.015)


def test_excluding_mixed_households_recovers_true_effect(spark):
    # The coupon adds 10 to a baseline spend of 20. It spills over to two of the four controls, one via a third account.
    accounts = [
        ("t0", "p", None),
        ("c0", "p", None),
        ("t1", "q", None),
        ("other", "q", "d"),
        ("c1", None, "d"),
    ]
    consumers = create_df(
        spark, accounts, "customer_id string, phone_key string, device_key string"
    )
    ids_by_arm = {
        "target": ["t0", "t1", "t2", "t3"],
        "control": ["c0", "c1", "c2", "c3"],
    }
    orders = make_orders_df(
        spark,
        [
            (customer_id, 3, 20.0 if customer_id in ("c2", "c3") else 30.0)
            for customer_id in sum(ids_by_arm.values(), [])
        ],
    )
    result = interference.household_spillover_lift(
        orders, make_assignments_df(spark, **ids_by_arm), consumers, COUPON
    )
    spend = result.filter("metric = 'spend'").select(
        "population", "n_target", "n_control", "diff", "diff_vs_all"
    )
    assert_rows(
        spend,
        [
            ("all", 4, 4, 5.0, 0.0),
            ("clean", 2, 2, 10.0, 5.0),
            ("mixed", 2, 2, 0.0, -5.0),
        ],
    )


def test_carryover_separates_fresh_lasting_and_repeat_effects(spark):
    first_assignments = make_assignments_df(
        spark, target="efghz", control="abcdz", unused="a"
    )
    second_assignments = make_assignments_df(spark, target="cdghz", control="abefy")
    spends = dict(
        zip(
            "bcdefghyz", (2.0, 10.0, 12.0, 3.0, 5.0, 9.0, 11.0, 99.0, 99.0), strict=True
        )
    )
    orders = make_orders_df(
        spark,
        [
            ("a", -1, 99.0),
            *((customer_id, 0, spend) for customer_id, spend in spends.items()),
        ],
    )
    diffs = {"fresh": (10.0, 0.5), "lasting": (3.0, 0.5), "repeat": (6.0, 0.0)}
    expected = [
        (effect, "spend", 2, 2, diff, math.sqrt(2))
        for effect, (diff, _) in diffs.items()
    ]
    expected += [
        (effect, "conversion", 2, 2, diff, diff) for effect, (_, diff) in diffs.items()
    ]
    assert_rows(
        interference.campaign_carryover(
            orders, first_assignments, second_assignments, COUPON
        ),
        expected,
    )
