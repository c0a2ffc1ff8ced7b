from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ablens.functions.measures import rounded_ratio, to_cents
from ablens.functions.stats import normal_p_value, sample_variance, student_p_value
from ablens.functions.text import normalize_text
from ablens.functions.times import parse_utc
from ablens.operators.orders import standardize_orders
from tests.helpers import create_df, rows, settings, student_t_p_value


def parse_timestamps(spark, texts):
    return [
        ts
        for (ts,) in rows(
            create_df(spark, zip(texts), "text string"), parse_utc("text")
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_iso_timestamps_parse_to_null(spark, ansi):
    # Synthetic, deliberately malformed timestamps; Spark's built-in cast accepts many of them.
    invalid = [
        None,
        "",
        "unknown",
        "31/01/2024 19:05",
        "2024",
        "2024-01-05",
        "2024-01-05T01:00",
        "epoch",
        "2024-02-30T12:00:00.000Z",
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00.000Z",
        "2024-01-05T24:00:00.000Z",
        "2024-01-05T23:59:60Z",
        "2024-01-05T01:00:00+19:00",
        "2024-01-05 01:00:00.000Z",
        "2024-1-05T01:00:00.0000Z",
        " 2024-1-05T01:00:00.000Z",
        "2024-01-05T01:00:00.Z",
        "2024-01-05T01:00:00Z\n",
        "2024-01-05T01:00:00 UTC",
        "2024-01-05T01:00:00z",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_timestamps(spark, invalid) == [None] * len(invalid)


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-840, 840),
        ),
        min_size=30,
    )
)
def test_supported_timestamp_formats_parse_to_utc(spark, cases):
    texts, expected = [], []
    # The extra case falls in the DST gap of the session time zone (New York).
    for ts, offset in [*cases, (datetime(2024, 3, 10, 2, 30), -30)]:
        zone = (
            f"{'-' if offset < 0 else '+'}{abs(offset) // 60:02}:{abs(offset) % 60:02}"
        )
        truncated = ts.replace(microsecond=0)
        texts += [
            ts.isoformat(),
            f"{ts.isoformat()}Z",
            f"{truncated.isoformat()}.000Z",
            ts.isoformat() + zone,
        ]
        expected += [ts, ts, truncated, ts - timedelta(minutes=offset)]
    assert parse_timestamps(spark, texts) == expected


@pytest.mark.parametrize(
    "time",
    [
        "'2024-11-03T06:30:00Z'",
        "TIMESTAMP'2024-11-03 06:30:00Z'",
        "TIMESTAMP_NTZ'2024-11-03 06:30:00'",
    ],
)
def test_standardize_orders_accepts_any_timestamp_type_and_column_name(spark, time):
    orders = standardize_orders(
        spark.sql(f"SELECT {time} AS placed"),
        "America/Sao_Paulo",
        {"placed": "ordered_at"},
    )
    assert rows(orders) == [(datetime(2024, 11, 3, 3, 30),)]


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (num, denom) for num in range(-205, 206) for denom in (3, 8, 40, 200, -200)
    ]
    pairs.append((10**15 * 1005 - 1, 10**18))
    expected = [
        float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for num, denom in pairs
    ]
    df = create_df(spark, [*pairs, (1, 0), (None, 1)], "top long, bottom long")
    assert [ratio for (ratio,) in rows(df, rounded_ratio("top", "bottom"))] == [
        *expected,
        None,
        None,
    ]


def test_to_cents_is_exact_and_returns_null_for_non_finite_values(spark):
    amounts = create_df(
        spark,
        zip([1.15, -0.07, 4.35, float("nan"), float("inf"), None]),
        "amount double",
    )
    assert [cents for (cents,) in rows(amounts, to_cents())] == [
        115,
        -7,
        435,
        None,
        None,
        None,
    ]


def test_constant_values_have_exactly_zero_variance(spark):
    values = spark.range(0, 343, numPartitions=7).select(lit(0.1).alias("value"))
    assert values.select(sample_variance(col("value"))).first()[0] == 0.0
    assert values.limit(1).select(sample_variance(col("value"))).first()[0] is None


def test_p_values_match_numerical_integration(spark):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, -1.0, 2.228139, 7.0)
        for dof in (1.0, 2.5, 10.0, 999_999.0, 1_000_001.0)
    ]
    df = create_df(spark, [*cases, (None, 3.0)], "t double, dof double")
    actual = [p for (p,) in rows(df, student_p_value(col("t"), col("dof")))]
    assert actual == pytest.approx(
        [*[student_t_p_value(t, dof) for t, dof in cases], None], abs=2e-9
    )
    assert spark.range(1).select(normal_p_value(lit(-1.959964))).first()[
        0
    ] == pytest.approx(0.05)


def test_normalizes_case_whitespace_and_unicode_form(spark):
    spellings = ["São José", "SÃO  JOSÉ", "\tsao jose\n", " ́ ", None]
    normalized = rows(
        create_df(spark, zip(spellings), "text string"), normalize_text(col("text"))
    )
    assert [text for (text,) in normalized] == ["SAO JOSE"] * 3 + [None] * 2
