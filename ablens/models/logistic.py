"""Logistic regression, fitted with Spark ML and scored as a native column expression."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit

log = logging.getLogger(__name__)

# Iteratively reweighted least squares converges in about six iterations; many more mean no finite solution exists.
MAX_ITERATIONS = 25

# Clip log odds to this magnitude so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model, with coefficients keyed by feature name and on the original feature scales."""

    intercept: float
    coefficients: Mapping[str, float]
    converged: bool

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability for the given feature columns."""
        log_odds = sum(
            (features[name] * weight for name, weight in self.coefficients.items()),
            self.intercept,
        )
        clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        return 1 / (1 + exp(-clipped))


def fit_logistic(
    train_df: DataFrame,
    features: Mapping[str, Column],
    prior_strength: float = 0.0,
    weight: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Fit ``label``, a binary outcome or a proportion, on non-null features. Scans ``train_df`` once per iteration.

    ``prior_strength`` applies L2 regularization like a normal prior with that precision, so it stabilizes
    small samples and has little effect on large ones. Logs a warning if the fit has not converged by ``max_iter``.
    """
    total_weight = train_df.select(F.sum(weight or lit(1))).first()[0]
    if not total_weight:
        return LogisticFit(0.0, dict.fromkeys(features, 0.0), converged=False)
    inputs = {f"_{name}": value.cast("double") for name, value in features.items()}
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        train_df.withColumns(inputs)
    )
    glr = GeneralizedLinearRegression(
        family="binomial", regParam=prior_strength / total_weight, maxIter=max_iter
    )
    if weight:
        # Normalize weights to start at even odds. Spark initializes high-weight rows at extreme odds and can diverge.
        assembled = assembled.withColumn(weight, col(weight) / total_weight)
        glr.setWeightCol(weight)
    model = glr.fit(assembled)
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    converged = model.summary.numIterations < max_iter
    if not converged:
        log.warning(
            "The logistic fit on %s has not converged after %d passes",
            ", ".join(features),
            max_iter,
        )
    return LogisticFit(model.intercept, coefficients, converged)
