"""Utilities for building training examples from historical data and fitting linear models on the cluster.

A fitted model is returned as a column expression over the feature columns, so scoring is a plain projection.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns
from inkledger.functions.days import day_number_literal

# L2 regularization on standardized coefficients, as an equivalent sample size. Only matters for small training sets.
_PRIOR_STRENGTH = 3.0

# Round scores to hide floating-point differences caused by summation order across tasks.
_SCORE_DECIMALS = 6

# Median regression converges when an iteration's root mean square change in predictions falls below this value.
MEDIAN_TOLERANCE = 5e-4
_MAX_PASSES = 1000
_MIN_RESIDUAL = 0.1
_RIDGE_PENALTY = 1e-3

# Scaling a reweighting step by a factor below 2 still reduces the loss; a large factor roughly halves the iterations.
_OVER_RELAXATION_FACTOR = 1.8


def compute_lagged_features(
    days: DataFrame, as_of: str, lags: Sequence[int], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute ``measures`` per publisher at each cutoff date, ``lag`` days before ``as_of``.

    ``days`` has one row per publisher and ``day``. Measures can reference each row's ``age`` in days at the
    cutoff: features use non-negative ages, and labels use negative ages (rows after the cutoff).
    """
    lagged_df = days.withColumn("lag", F.explode(F.lit(list(lags)))).withColumn(
        "age", day_number_literal(as_of) - F.col("lag") - F.col("day")
    )
    return lagged_df.groupBy("user_id", "lag").agg(*alias_columns(measures))


def get_training_lags(horizon_days: int, training_weeks: int) -> list[int]:
    """Return the lags in days of weekly training cutoffs, starting with the latest that has a full label window."""
    if training_weeks < 1:
        raise ValueError(f"training_weeks must be at least 1, got {training_weeks}")
    return [horizon_days + 7 * week for week in range(training_weeks)]


def in_trailing_days(days: int) -> Column:
    """Match rows in the ``days``-day window ending on the cutoff date in :func:`compute_lagged_features`."""
    return F.col("age").between(0, days - 1)


def in_following_days(days: int) -> Column:
    """Match rows in the ``days``-day window after the cutoff date in :func:`compute_lagged_features`."""
    return F.col("age").between(-days, -1)


def log_scale(value: Column) -> Column:
    """Apply ``log1p`` to a heavy-tailed value for use in a linear model, treating nulls and negatives as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label_col`` is true.

    Falls back to the Laplace-smoothed positive rate if the training data does not contain both classes.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    vectors_df = train_df.select(
        array_to_vector(F.array(*_cast_to_double(feature_cols))).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / row_count).fit(vectors_df)
    log_odds = _linear_predictor([model.intercept, *model.coefficients], feature_cols)
    return F.round(1 / (1 + F.exp(-log_odds)), _SCORE_DECIMALS)


def fit_median_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    tolerance: float = MEDIAN_TOLERANCE,
) -> Column | None:
    """Return a linear predictor for the median of ``target_col``, or ``None`` if there is no training data.

    Uses iteratively reweighted least squares (IRLS), downweighting each example by its previous residual to
    approximate least absolute deviations. Each iteration computes the weighted cross products in one
    aggregation. Raises ``ArithmeticError`` if the predictions do not converge.
    """
    n_cols = len(feature_cols) + 2
    vectors_df = train_df.select(
        F.array(F.lit(1.0), *_cast_to_double([*feature_cols, target_col])).alias("x")
    )
    upper_indices = np.triu_indices(n_cols)
    cross_products = [f"sum(weight * x[{i}] * x[{j}])" for i, j in zip(*upper_indices)]

    def compute_weighted_moments(weight_expr: str) -> np.ndarray:
        moments = np.zeros((n_cols, n_cols))
        sums = (
            vectors_df.selectExpr("x", f"{weight_expr} AS weight")
            .selectExpr(*cross_products)
            .first()
        )
        moments[upper_indices] = moments.T[upper_indices] = [
            total or 0.0 for total in sums
        ]
        return moments

    def solve_normal_equations(moments: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(n_cols - 1), moments[:-1, -1]
        )

    unweighted_moments = compute_weighted_moments("1D")
    if not unweighted_moments[0, 0]:
        return None
    coefficients = solve_normal_equations(unweighted_moments)
    for _ in range(_MAX_PASSES):
        residual_expr = " + ".join(
            f"{coef:.17e} * x[{i}]" for i, coef in enumerate([*coefficients, -1])
        )
        step = (
            solve_normal_equations(
                compute_weighted_moments(
                    f"1 / greatest(abs({residual_expr}), {_MIN_RESIDUAL}D)"
                )
            )
            - coefficients
        )
        coefficients += _OVER_RELAXATION_FACTOR * step
        if (
            step @ unweighted_moments[:-1, :-1] @ step
            <= tolerance**2 * unweighted_moments[0, 0]
        ):
            return F.round(
                _linear_predictor(coefficients, feature_cols), _SCORE_DECIMALS
            )
    raise ArithmeticError(
        f"the median of {target_col} did not settle in {_MAX_PASSES} passes"
    )


def _cast_to_double(column_names: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double") for name in column_names]


def _linear_predictor(
    coefficients: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    intercept, *slopes = map(float, coefficients)
    return sum(
        (
            slope * feature
            for slope, feature in zip(slopes, _cast_to_double(feature_cols))
        ),
        F.lit(intercept),
    )
