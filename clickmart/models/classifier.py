"""Logistic regression for purchase and churn scoring."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

# L2 regularization strength, in pseudo-examples: it stabilizes small fits and weakens as the training set grows.
PRIOR_EXAMPLES = 10


def fit_probability(
    examples: DataFrame, features: Sequence[Column], outcome: str
) -> Column:
    """Fit a classifier for the boolean ``outcome`` on non-null ``features`` and return a probability expression.

    ``examples`` is read twice. If either class is missing, warn and return the smoothed positive rate instead.
    """
    num_examples, num_positive = examples.agg(count("*"), count_if(outcome)).first()
    if num_positive in (0, num_examples):
        warnings.warn(
            f"Nothing to train on: {num_positive} of {num_examples} examples are {outcome}.",
            stacklevel=2,
        )
        return lit((num_positive + 1) / (num_examples + 2))
    training = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(outcome).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4).fit(
        training
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
