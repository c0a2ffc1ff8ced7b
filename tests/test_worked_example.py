"""Tests for the descriptive operators on eleven synthetic orders, with results that can be checked by hand."""

from datetime import date

import pytest

from ablens.inference import significance
from ablens.operators import (
    buyers,
    cohorts,
    kpis,
    outliers,
    profiling,
    segments,
    temporal,
)
from ablens.queries.tables import COUPON, Tables
from tests.helpers import assert_rows, rows
from tests.samples import make_assignments, make_order, write_tables

ORDERS = [
    ("o01", "u1", "2024-01-01T23:50:00Z", 10.0, "ANDROID", "north"),
    ("o02", "u1", "2024-01-02T00:10:00Z", 99.5, "IOS", "north"),
    ("o03", "u1", "2024-01-05T12:00:00Z", 100.0, "ANDROID", "south"),
    ("o04", "u2", "2024-01-06T03:00:00Z", 250.0, "IOS", "east"),
    ("o05", "u2", "2024-01-06T21:00:00Z", None, "IOS", "east"),
    ("o06", "u3", "2024-01-04T09:00:00Z", 40.5, None, "south"),
    ("o07", "u4", "2024-01-01T12:30:00Z", 20.0, "ANDROID", "north"),
    ("o08", "u4", "2024-01-07T18:00:00Z", 30.0, "DESKTOP", None),
    ("o09", "u5", "2024-01-05T01:00:00Z", 70.0, "ANDROID", "south"),
    ("o10", "u9", "2024-01-03T10:00:00Z", 15.0, "IOS", "north"),
    ("o11", None, "2024-01-03T11:00:00Z", 25.0, "IOS", "east"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    records = [
        make_order(*row[:4], origin_platform=row[4], delivery_address_district=row[5])
        for row in ORDERS
    ]
    assignments = make_assignments(
        target=["u1", "u2", "u3", "u7"], control=["u4", "u5", "u6"]
    )
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("example"),
            food_orders=records,
            ab_assignments=assignments,
        ),
    )


def test_balance_arms_downsamples_larger_arm(tables):
    assert rows(cohorts.compute_min_arm_size(tables.assignments())) == [(3,)]
    assert rows(tables.members().subtract(cohorts.balance_arms(tables.members()))) == [
        ("u2", "target")
    ]


def test_scorecard(tables):
    assert_rows(
        kpis.arm_scorecard(tables.buyers()),
        [
            ("control", 2, 3, 120.0, 40.0, 50.0, 1.5, 60.0, 6.0, 2, 66.67),
            ("target", 3, 6, 500.0, 83.33, 66.67, 2.0, 166.67, 1.33, 3, 50.0),
        ],
    )


def test_scorecard_matches_joined_component_kpis(tables):
    buyer_totals_df = tables.buyers()
    joined_df = kpis.arm_kpis(buyer_totals_df)
    for kpi_fn in (kpis.arm_user_kpis, kpis.arm_order_gap, kpis.weekend_share):
        joined_df = joined_df.join(kpi_fn(buyer_totals_df), "arm")
    assert_rows(kpis.arm_scorecard(buyer_totals_df), rows(joined_df.drop("gaps")))


def test_order_gaps_use_calendar_days(tables):
    gaps_df = buyers.compute_order_gaps(tables.orders(), tables.members()).dropna()
    assert dict(rows(gaps_df, "order_id", "gap_days")) == {
        "o02": 1,
        "o03": 3,
        "o05": 0,
        "o08": 6,
    }


def test_mean_amount_differs_from_revenue_per_order(tables):
    assert rows(kpis.compute_experiment_totals(tables.buyers())) == [(5, 9)]
    shares_df = kpis.arm_shares(tables.buyers()).select(
        "arm", "users_pct", "orders_pct", "avg_amount"
    )
    assert_rows(
        shares_df, [("control", 40.0, 33.33, 40.0), ("target", 60.0, 66.67, 100.0)]
    )


def test_weekend_includes_friday_unless_overridden(tables):
    split_df = kpis.weekday_weekend_split(tables.buyers())
    assert_rows(
        split_df, [("control", 3, 1, 2, 33.3, 66.7), ("target", 6, 3, 3, 50.0, 50.0)]
    )
    buyer_totals_df = buyers.aggregate_buyer_totals(
        tables.orders(), tables.members(), weekend=["Sat", "Sun"]
    )
    assert_rows(
        kpis.weekend_share(buyer_totals_df),
        [("control", 1, 33.33), ("target", 2, 33.33)],
    )


@pytest.mark.parametrize(
    "summary", [profiling.numeric_summary, profiling.exact_numeric_summary]
)
def test_amount_summary(tables, summary):
    assert rows(summary(tables.facts())) == [(8, 10.0, 77.5, 40.5, 250.0, 250.0)]


def test_value_bands_and_outlier_trimming(tables):
    expected_bands = [
        (None, "", 1),
        (0, "0–99", 6),
        (100, "100–199", 1),
        (200, "200–299", 1),
    ]
    assert rows(profiling.value_bands(tables.facts())) == expected_bands
    trimmed_df = outliers.trim_outliers(tables.facts(), percent=50)
    assert_rows(
        trimmed_df.select("amount"), [(None,), (10.0,), (20.0,), (30.0,), (40.5,)]
    )


def test_rankings_break_ties_by_name(tables):
    district_kpis_df = segments.compute_dimension_kpis(tables.facts())
    top_districts_df = segments.top_k(district_kpis_df, "revenue_per_order", k=2)
    assert rows(top_districts_df) == [
        (1, "east", 2, 250.0, 125.0),
        (2, "south", 3, 210.5, 70.17),
    ]
    assert rows(segments.top_k(district_kpis_df, "orders"), "district") == [
        ("north",),
        ("south",),
        ("east",),
        (None,),
    ]


def test_weekdays_and_hour_bands_are_sorted_chronologically(tables):
    weekdays = rows(
        temporal.amount_by_weekday(tables.facts()), "weekday_name", "avg_amount"
    )
    assert weekdays == [
        ("Mon", 15),
        ("Tue", 99.5),
        ("Thu", 40.5),
        ("Fri", 85),
        ("Sat", 250),
        ("Sun", 30),
    ]
    hour_bands = rows(
        temporal.amount_by_hour_band(tables.facts()), "band", "avg_amount"
    )
    assert hour_bands == [
        ("0–3", 84.75),
        ("3–6", 250),
        ("9–12", 40.5),
        ("12–15", 60),
        ("18–21", 30),
        ("21–24", 10),
    ]


def test_daily_series(tables):
    revenue_by_day = {1: 30, 2: 99.5, 4: 40.5, 5: 170, 6: 250, 7: 30}
    assert rows(temporal.compute_daily_revenue(tables.facts())) == [
        (date(2024, 1, day), revenue_by_day[day]) for day in revenue_by_day
    ]
    target_counts_df = temporal.count_daily_orders(tables.facts(), ["arm"]).filter(
        "arm = 'target'"
    )
    assert [(day.day, count) for day, _, count in rows(target_counts_df)] == [
        (1, 1),
        (2, 1),
        (4, 1),
        (5, 1),
        (6, 2),
    ]


def test_weekly_pattern_uses_local_time_zone(tables):
    pattern_df = temporal.compute_weekly_pattern(
        tables.facts("America/Sao_Paulo").filter("customer_id = 'u5'")
    )
    assert rows(pattern_df) == [("control", 3, 21, False, 1, 70.0)]


def test_significance(tables):
    rollup_df = buyers.build_user_rollup(tables.buyers())
    revenue_result = (
        significance.mean_test(rollup_df, COUPON).filter("metric = 'revenue'").first()
    )
    assert (revenue_result.t_stat, revenue_result.dof) == pytest.approx(
        (1.642738, 2.095884)
    )
    assert significance.proportion_test(
        rollup_df, COUPON
    ).first().z_stat == pytest.approx(0.372678)
