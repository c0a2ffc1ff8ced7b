"""Tests that the models outperform a constant baseline on holdout data without data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, expr, to_date, when

from ablens.functions.hashing import is_held_out
from ablens.models import amounts, clusters, forecast, propensity, response
from ablens.operators.registers import with_account
from ablens.queries import models
from ablens.queries.catalog import discover_queries, has_sql
from ablens.queries.tables import COUPON, Tables
from tests.helpers import assert_rows, create_df, rows, select, table


def log_loss(labels, probs):
    return -np.mean(np.where(labels == 1, np.log(probs), np.log(1 - probs)))


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1"])
def test_repeat_odds_match_maximum_likelihood_fit(spark, data_dirs, tables):
    members = select(data_dirs[tables], "SELECT * FROM history")
    features = np.c_[
        np.ones(len(members)), members.arm == "target", np.log1p(members.prior_orders)
    ]
    coefs = np.zeros(3)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * (probs * (1 - probs)) @ features
        coefs += np.linalg.solve(hessian, features.T @ ((members.orders > 1) - probs))
    terms = dict(
        zip(["intercept", "target", "prior_orders"], coefs.tolist(), strict=True)
    )
    expected = [
        (term, coef, float(np.exp(coef)), len(members)) for term, coef in terms.items()
    ]
    assert_rows(models.repeat_odds_model(spark, data_dirs[tables]), expected)


def test_repeat_odds_are_null_under_quasi_complete_separation(spark):
    members = [
        ("target", 0, 2),
        ("target", 3, 5),
        ("control", 0, 0),
        ("control", 0, 2),
        ("control", 3, 1),
    ]
    odds = propensity.estimate_repeat_odds(
        create_df(spark, members, "arm string, prior_orders long, orders long"), COUPON
    )
    assert rows(odds, "coefficient", "odds_ratio", "members") == [(None, None, 5)] * 3


def test_purchase_scores_outperform_base_rate(spark, data_dirs):
    scored = models.repeat_purchase_model(spark, data_dirs["sf0.01"]).toPandas()
    expected = select(
        data_dirs["sf0.01"],
        """SELECT customer_id, arm, md5(customer_id)[1] IN ('0', '1', '2', '3'),
                  coalesce(max(order_date) >= DATE '2024-02-01', false)::INTEGER
           FROM members LEFT JOIN records USING (customer_id) GROUP BY customer_id, arm""",
    )
    assert sorted(scored.iloc[:, :4].to_numpy().tolist()) == sorted(
        expected.to_numpy().tolist()
    )
    holdout = scored[scored.held_out]
    base_rate = scored[~scored.held_out].label.mean()
    assert log_loss(holdout.label, holdout.score) < 0.85 * log_loss(
        holdout.label, base_rate
    )


def test_uplift_is_calibrated_and_ranks_holdout_customers(spark, data_dirs):
    scored = models.coupon_uplift_model(spark, data_dirs["sf0.1"]).toPandas()
    train = scored[~scored.held_out]
    holdout = scored[scored.held_out]
    base_rates = train.groupby("arm").label.mean()
    assigned_arm_probs = np.where(
        holdout.arm == "target", holdout.p_target, holdout.p_control
    )
    assert log_loss(holdout.label, assigned_arm_probs) < 0.85 * log_loss(
        holdout.label, holdout.arm.map(base_rates)
    )
    assert train.uplift.mean() == pytest.approx(
        base_rates.target - base_rates.control, abs=0.01
    )
    bucket_rates = (
        holdout.groupby([holdout.uplift > holdout.uplift.median(), "arm"])
        .label.mean()
        .unstack()
    )
    observed_uplift = bucket_rates.target - bucket_rates.control
    assert observed_uplift[True] > observed_uplift[False] + 0.03


def test_holdout_labels_do_not_leak_into_scores(spark, data_dirs):
    tables = Tables(spark, data_dirs["awkward"])
    cutoff = date(2024, 2, 1)

    def predict(orders):
        scored = propensity.predict_purchase_propensity(
            orders, tables.members(), tables.read("consumers"), COUPON, cutoff
        )
        return rows(scored, "customer_id", "arm", "score")

    original_scores = predict(tables.orders())
    assert all(0 < score < 1 for *_, score in original_scores)
    is_train_or_pre_cutoff = ~is_held_out("customer_id") | (
        to_date("ordered_at") < cutoff
    )
    assert_rows(predict(tables.orders().where(is_train_or_pre_cutoff)), original_scores)


def test_probabilities_are_small_but_positive_without_orders(spark, data_dirs):
    tables = Tables(spark, data_dirs["awkward"])
    history = COUPON.history(tables.orders().limit(0), tables.members())
    scored = propensity.predict_uplift(history, tables.read("consumers"), COUPON)
    assert all(
        0 < prob < 0.01 for row in rows(scored, "p_target", "p_control") for prob in row
    )


def test_predicted_amounts_outperform_geometric_mean(spark, data_dirs):
    predictions = (
        models.order_amount_model(spark, data_dirs["sf0.01"])
        .where("amount > 0")
        .toPandas()
    )
    holdout = predictions[predictions.held_out]
    baseline = np.log(predictions[~predictions.held_out].amount).mean()
    log_mse = np.mean(np.log(holdout.predicted / holdout.amount) ** 2)
    assert log_mse < 0.8 * np.mean((np.log(holdout.amount) - baseline) ** 2)


def test_amount_model_scores_every_order_without_holdout_leakage(
    spark, data_dirs, as_if_large
):
    tables = Tables(spark, data_dirs["awkward"])

    def predict(orders):
        return rows(
            amounts.predict_amounts(orders, tables.read("restaurants")),
            "order_id",
            "predicted",
        )

    original_predictions = predict(tables.orders())
    assert (
        len(original_predictions)
        == tables.orders().where("order_id IS NOT NULL").count()
    )
    assert all(0 < amount < 5000 for _, amount in original_predictions)
    perturbed_amount = when(is_held_out("order_id"), 1e6).otherwise(col("amount"))
    assert_rows(
        predict(tables.orders().withColumn("amount", perturbed_amount)),
        original_predictions,
    )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_clusters_converge_with_low_inertia(spark, data_dirs, tables):
    clustered = models.customer_clusters(spark, data_dirs[tables])
    expected = select(
        data_dirs[tables],
        """SELECT customer_id, count(*), avg(money), max(max(order_date)) OVER () - max(order_date)
           FROM records WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND amount > 0
           GROUP BY customer_id""",
    )
    assert_rows(
        clustered.drop("cluster_no"), list(expected.itertuples(index=False, name=None))
    )
    buyers = clustered.toPandas()
    features = np.c_[
        np.log(buyers.row_count), np.log(buyers.avg_amount), buyers.idle_days
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.cluster_no == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == buyers.cluster_no) >= 0.97
    assert (
        squared_distances[np.arange(len(features)), buyers.cluster_no].sum()
        < 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("tickets", "groups"), [([5.0] * 4, 1), ([5.0, 5.0, 9.0, 9.0], 2)]
)
def test_identical_buyers_share_a_cluster(spark, tickets, groups):
    records = [
        (str(i), datetime(2024, 1, 1), amount) for i, amount in enumerate(tickets)
    ]
    orders = create_df(
        spark, records, "customer_id string, ordered_at timestamp_ntz, amount double"
    )
    assignments = set(
        rows(clusters.cluster_customers(orders), "avg_amount", "cluster_no")
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == groups


def test_forecast_outperforms_per_series_mean(spark, data_dirs):
    result = models.daily_orders_forecast(spark, data_dirs["sf0.1"]).toPandas()
    series = select(
        data_dirs["sf0.1"],
        """SELECT city, arm, count(order_id) FILTER (order_date < DATE '2024-02-16') / 77 AS daily_mean,
                  count(order_id) FILTER (order_date BETWEEN DATE '2024-02-16' AND DATE '2024-02-29') AS later
           FROM facts GROUP BY city, arm HAVING daily_mean > 0""",
    )
    assert (len(result), result.actual.sum()) == (14 * len(series), series.later.sum())
    result = result.merge(series, on=["city", "arm"])
    assert (result.actual - result.forecast).abs().sum() < 0.6 * (
        result.actual - result.daily_mean
    ).abs().sum()


@pytest.mark.parametrize(
    ("history_days", "week"), [(21, [1, 0, 2, 3, 5, 8, 6]), (3, [4] * 7), (10, [4] * 7)]
)
def test_forecast_extends_weekly_seasonality_and_ignores_future_actuals(
    spark, history_days, week
):
    start = datetime(2024, 2, 16)
    days = [start + timedelta(days=offset) for offset in range(-history_days, 14)]
    counts = {day: week[day.weekday()] if day < start else 9 for day in days}
    records = [
        ("o", None, "target", day, 1.0) for day in days for _ in range(counts[day])
    ]
    facts = create_df(
        spark,
        records,
        "order_id string, city string, arm string, ordered_at timestamp_ntz, amount double",
    )
    expected = [
        (None, "target", day.date(), 9, float(week[day.weekday()]))
        for day in days
        if day >= start
    ]
    assert_rows(forecast.forecast_daily_orders(facts, start.date()), expected)


def test_injected_segment_effect_is_detected_and_confirmed(spark):
    # Synthetic customers: the coupon adds two orders for accounts under a year old and has no effect on the rest.
    customers = spark.range(6000).selectExpr(
        "string(id) AS customer_id",
        "IF(id % 2 = 0, 'target', 'control') AS arm",
        "pmod(hash(id), 1200) AS age",
    )
    consumers = customers.selectExpr(
        "customer_id",
        "true AS active",
        "'A' AS home_city",
        "to_timestamp_ntz(DATE'2024-01-01' - age) AS created_at",
    )
    history = customers.selectExpr(
        "customer_id",
        "arm",
        "pmod(hash(customer_id, 1), 4) AS prior_orders",
        "0 AS prior_cents",
        "pmod(hash(customer_id, 2), 5) + IF(arm = 'target' AND age < 365, 2, 0) AS orders",
    )
    recent, tenured = response.find_response_segments(
        history, consumers, COUPON, depth=1
    ).collect()
    assert (recent.rule, recent.confirmed, recent.differs_from_rest) == (
        "account_days < 365",
        True,
        True,
    )
    assert not tenured.confirmed

    members = history.join(customers.drop("arm"), "customer_id")
    members = members.withColumn(
        "seen", expr("md5('7:' || customer_id) < '8'")
    ).toPandas()
    slope = np.polyfit(
        members[members.seen].prior_orders, members[members.seen].orders, 1
    )[0]
    holdout = members[~members.seen]
    means = (
        (holdout.orders - slope * holdout.prior_orders)
        .groupby([holdout.age < 365, holdout.arm])
        .mean()
        .unstack()
    )
    assert [tenured.diff, recent.diff] == pytest.approx(
        list(means.target - means.control)
    )


def test_segment_effect_reports_uncapped_and_capped_estimates(spark):
    history = spark.range(4000).selectExpr(
        "string(id) AS customer_id",
        "IF(id % 2 = 0, 'target', 'control') AS arm",
        "0 AS prior_orders",
        "0 AS prior_cents",
        "IF(id % 400 = 0, 1001, 1) AS orders",
    )
    (root_segment,) = response.find_response_segments(
        history, table(spark, "consumers", []), COUPON, depth=0
    ).collect()
    n_outliers = history.where("orders > 1 AND md5('7:' || customer_id) >= '8'").count()
    assert (root_segment.cap, root_segment.capped_diff) == (1, 0.0)
    assert (
        root_segment.diff == pytest.approx(1000 * n_outliers / root_segment.n_target)
        and n_outliers
    )


def test_segment_rules_reproduce_member_counts(spark, data_dirs):
    tables = Tables(spark, data_dirs["sf0.01"])
    members = with_account(tables.history(), tables.read("consumers"), COUPON.start)
    members = members.withColumn("prior_spend", col("prior_cents") / 100)
    segments = models.coupon_response_segments(spark, tables.folder).collect()
    *sizes, total = members.select(
        *[count_if(expr(segment.rule)) for segment in segments], count("*")
    ).first()
    assert (
        len(segments) > 1
        and sizes == [segment.members for segment in segments]
        and sum(sizes) == total
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if not has_sql(name)]
)
def test_estimators_and_models_handle_empty_tables(spark, data_dirs, name):
    single_row_queries = dict.fromkeys(
        ["amount_summary", "bootstrap_revenue_lift", "repeat_rate_test"], 1
    )
    expected_counts = {
        **single_row_queries,
        "buyer_mean_test": 2,
        "repeat_odds_model": 3,
        "campaign_carryover": 6,
    }
    assert len(
        discover_queries()[name](spark, data_dirs["empty"]).collect()
    ) == expected_counts.get(name, 0)
