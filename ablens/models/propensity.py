"""Purchase propensity and coupon uplift models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    inline,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from ablens.functions.hashing import is_held_out
from ablens.inference.design import ExperimentDesign, build_member_history
from ablens.models.logistic import fit_logistic
from ablens.operators.buyers import is_repeat
from ablens.operators.registers import with_account
from ablens.plans.scratch import materialize

_PRIOR_STRENGTH = 4.0

# Counts are capped to limit the influence of outliers such as shared guest accounts.
_CUSTOMER_FEATURES = {
    "activity": "ln(1 + least(prior_rows, 100))",
    "recent_activity": "ln(1 + least(recent_rows, 100))",
    "has_ordered": "int(prior_rows > 0)",
    "freshness": "coalesce(exp(-idle_days / 14), 0)",
    "closed_account": "int(active <=> false)",
    "account_years": "coalesce(least(greatest(account_days / 365, 0), 10), 0)",
    "first_year": "int(coalesce(account_days < 365, false))",
    "unknown_age": "int(account_days IS NULL)",
}

# Features that get an interaction term with the treatment.
_EFFECT_MODIFIERS = ("activity", "account_years", "first_year")


def estimate_repeat_odds(history: DataFrame, design: ExperimentDesign) -> DataFrame:
    """Estimate the treatment effect on the odds of a repeat purchase.

    Fits an unpenalised logistic regression on the arm (``target``) and ln(1 + ``prior_orders``).
    Members with the same feature values are aggregated into one weighted row.

    Returns ``term, coefficient, odds_ratio, members``. Coefficients are null if the fit does not converge.
    """
    repeat_rate = avg(is_repeat().cast("int")).alias("label")
    examples = materialize(
        history.groupBy("arm", "prior_orders").agg(
            count("*").alias("count"), repeat_rate
        )
    )
    features = {
        "target": design.sides()["target"],
        "prior_orders": log1p("prior_orders"),
    }
    model = fit_logistic(examples, features, weight="count")
    terms = [
        struct(
            lit(term).alias("term"),
            when(lit(model.converged), value).alias("coefficient"),
        )
        for term, value in {"intercept": model.intercept, **model.coefficients}.items()
    ]
    return (
        examples.agg(zeroifnull(F.sum("count")).alias("members"))
        .select(inline(array(*terms)), "members")
        .select(
            "term", "coefficient", exp("coefficient").alias("odds_ratio"), "members"
        )
    )


def predict_purchase_propensity(
    orders: DataFrame,
    members: DataFrame,
    consumers: DataFrame,
    design: ExperimentDesign,
    cutoff: date,
) -> DataFrame:
    """Predict each member's probability of ordering on or after ``cutoff``.

    Features exclude data timestamped on or after the cutoff. Holdout members are scored but excluded
    from training.

    Returns ``customer_id, arm, held_out, label, score``.
    """
    examples = _build_labeled_examples(
        build_member_history(orders, members, cutoff), consumers, cutoff
    )
    features = _build_features(design.sides()["target"].cast("int"))
    model = fit_logistic(examples.filter("NOT held_out"), features, _PRIOR_STRENGTH)
    return examples.select(
        "customer_id",
        "arm",
        "held_out",
        "label",
        model.probability(features).alias("score"),
    )


def predict_uplift(
    history: DataFrame, consumers: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Predict the uplift in each member's probability of ordering after the experiment starts.

    Fits a single model for both arms (an S-learner), with interaction terms that let the effect vary.
    With a separate model per arm, the noise in every coefficient would carry into the uplift.

    Returns ``customer_id, arm, held_out, label, p_target, p_control, uplift``.
    """
    examples = _build_labeled_examples(history, consumers, design.start)
    training_features = _build_features(design.sides()["target"].cast("int"))
    model = fit_logistic(
        examples.filter("NOT held_out"), training_features, _PRIOR_STRENGTH
    )
    return examples.select(
        "customer_id",
        "arm",
        "held_out",
        "label",
        model.probability(_build_features(lit(1))).alias("p_target"),
        model.probability(_build_features(lit(0))).alias("p_control"),
    ).withColumn("uplift", col("p_target") - col("p_control"))


def _build_labeled_examples(
    history: DataFrame, consumers: DataFrame, cutoff: date
) -> DataFrame:
    return materialize(
        with_account(history, consumers, cutoff)
        .withColumn("held_out", is_held_out("customer_id"))
        .selectExpr(
            "customer_id",
            "arm",
            "held_out",
            "int(row_count > 0) AS label",
            *[
                f"{expression} AS {name}"
                for name, expression in _CUSTOMER_FEATURES.items()
            ],
        )
    )


def _build_features(treated: Column) -> dict[str, Column]:
    base = {name: col(name) for name in _CUSTOMER_FEATURES}
    return {
        **base,
        "treated": treated,
        **{f"treated_{name}": treated * base[name] for name in _EFFECT_MODIFIERS},
    }
