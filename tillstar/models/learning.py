"""Shared model utilities: the result type and a logistic regression that returns a column expression."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and evaluation metrics. A metric is None if there was no data to compute it on."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def evaluate_model(
    model: str, predictions: DataFrame, summary: DataFrame
) -> ModelResult:
    """Run a single-row evaluation query, log its metrics and return them with the predictions."""
    metrics = summary.first().asDict()
    log.info("Evaluation of the %s: %s", model, metrics)
    return ModelResult(predictions, metrics)


def fit_log_odds(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the log-odds of `label` as an expression over the same columns.

    `features` must be non-null SQL expressions. `examples` is scanned once per iteration, so it should be
    materialized. If it does not contain both classes, the result is the log-odds of the smoothed base rate.
    """
    positives, negatives = examples.selectExpr(
        f"count_if({label})", f"count_if(NOT {label})"
    ).first()
    if not positives or not negatives:
        return F.lit(math.log((positives + 1) / (negatives + 1)))

    values = [F.expr(f"double({feature})") for feature in features]
    training = examples.select(
        array_to_vector(F.array(*values)).alias("features"),
        F.expr(f"double({label}) AS label"),
    )
    # With few features, Newton's method (IRLS) needs far fewer passes over the data than gradient methods.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-4, maxIter=15
    ).fit(training)
    terms = [
        value * float(weight)
        for value, weight in zip(values, model.coefficients, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))
