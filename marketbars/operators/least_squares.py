"""Fit a single least-squares model on arbitrary feature columns and any number of rows.

One aggregation computes the means and covariances needed for both fitting and scoring. Centred
moments preserve precision even though open, high, low and close are nearly collinear and volume
is a million times larger. Singular systems are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from marketbars.functions.columns import all_not_null
from marketbars.functions.numbers import is_constant
from marketbars.operators.linear import TEST, TRAIN, chronological_split

_ZERO_TOLERANCE = 1e-13
_REPORT_SCHEMA = (
    "term string, coefficient double, train_rows bigint, test_rows bigint, score double"
)


@dataclass(frozen=True)
class Moments:
    """The row count, means and covariances of the features and label, with the label last."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, in the original (unscaled) units."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def score(self, moments: Moments) -> float:
        """Compute R-squared from moments. A constant label scores 1 if predictions match, else 0."""
        residual_weights = np.append(list(self.coefficients.values()), -1.0)
        bias = self.intercept + residual_weights @ moments.means
        mse = (
            max(residual_weights @ moments.covariances @ residual_weights, 0.0)
            + bias**2
        )
        variance = moments.covariances[-1, -1]
        return float(1 - mse / variance if variance > 0 else mse <= 1e-18)


def compute_moments_by_group(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute moments for each value of a low-cardinality `group_column`, such as train and test."""
    values = [col(name).cast("double") for name in columns]
    pairs = combinations_with_replacement(values, 2)
    group_stats = df.groupBy(group_column).agg(
        F.count("*"),
        array(*map(avg, values)),
        array(*map(is_constant, values)),
        array(*(covar_pop(left, right) for left, right in pairs)),
    )
    moments = {}
    for name, count, means, constant_mask, upper_triangle in group_stats.collect():
        covariances = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariances[upper_indices] = covariances.T[upper_indices] = upper_triangle
        covariances[constant_mask, :] = covariances[:, constant_mask] = 0.0
        moments[name] = Moments(count, np.array(means), covariances)
    return moments


def fit(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Fit ordinary least squares with an intercept, using the minimum-norm solution if singular."""
    if not np.isfinite(moments.covariances).all():
        raise ValueError("The examples hold values that are too large to be squared")
    feature_cov = moments.covariances[:-1, :-1]
    feature_label_cov = moments.covariances[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    scale = np.where(stddevs > 0, stddevs, 1.0)
    correlations = feature_cov / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlations, feature_label_cov / scale, rcond=_ZERO_TOLERANCE)[
            0
        ]
        / scale
    )
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def fit_and_score(bars: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit on the oldest 80% of each symbol's rows, score on the rest, and return one row per term.

    Rows with a null feature or label are dropped first. The result is empty without training rows.
    """
    examples = bars.filter(all_not_null(*features, label))
    split_df = examples.withColumn("subset", chronological_split())
    moments = compute_moments_by_group(split_df, "subset", [*features, label])
    report = []
    if TRAIN in moments:
        model = fit(moments[TRAIN], features)
        metrics = (moments[TRAIN].rows, moments[TEST].rows, model.score(moments[TEST]))
        terms = {"intercept": model.intercept, **model.coefficients}
        report = [(term, coefficient, *metrics) for term, coefficient in terms.items()]
    return bars.sparkSession.createDataFrame(report, _REPORT_SCHEMA)
