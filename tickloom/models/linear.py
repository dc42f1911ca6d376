"""Linear baselines: logistic regression for direction and least squares for the next close."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.samples import ROLLING_FEATURES
from tickloom.operators.labels import DIRECTION, NEXT_CLOSE
from tickloom.schemas import CANDLE_VALUE_COLUMNS
from tickloom.sources.tables import create_local_df

_TERMS_SCHEMA = "term string, mean double, std double, weight double"

COEFFICIENTS = ("intercept", *(f"{name}_weight" for name in CANDLE_VALUE_COLUMNS))
REGRESSIONS_SCHEMA = (
    "symbol string, examples bigint, r_squared double, no_change_r_squared double, "
    + (", ".join(f"{name} double" for name in COEFFICIENTS))
)

# Variation below this fraction of a value's magnitude, or of the total, is floating-point noise.
_NOISE_TOLERANCE = 1e-13


def fit_logistic_weights(
    samples: DataFrame,
    features: Sequence[str] = ROLLING_FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression of direction on standardised features.

    Returns one row per feature and one for the intercept, or no rows unless both classes occur.
    The weights minimise the mean logistic loss plus `l2_penalty` times the squared feature weights.
    A constant feature gets weight 0.
    """
    spark = samples.sparkSession
    positive_rate, *moments = samples.agg(
        F.avg(DIRECTION),
        *(F.array(F.avg(name), F.stddev_samp(name)) for name in features),
    ).first()
    if positive_rate in (None, 0, 1):
        return create_local_df(spark, [], _TERMS_SCHEMA)

    standardised = [
        (F.col(name) - mean) / std if std > 0 else F.lit(0.0)
        for name, (mean, std) in zip(features, moments)
    ]
    # MLlib's L2 penalty is `regParam` / 2 times the squared weights.
    model = LogisticRegression(
        labelCol=DIRECTION,
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    ).fit(
        samples.select(
            array_to_vector(F.array(*standardised)).alias("features"), DIRECTION
        )
    )
    terms = [
        (name, mean, std, weight)
        for name, (mean, std), weight in zip(
            features, moments, model.coefficients.toArray()
        )
    ]
    return create_local_df(
        spark, [*terms, ("intercept", None, None, model.intercept)], _TERMS_SCHEMA
    )


def fit_next_close_regressions(
    examples: DataFrame, min_examples: int = 30
) -> DataFrame:
    """Fit a per-symbol OLS regression of the next close on the OHLCV values and an intercept.

    Spark aggregates each symbol to one covariance matrix regardless of its row count, and only
    those small matrices are solved in Python. The four prices are nearly collinear, so the fit uses
    their offsets from the close, which gives an equivalent but much better conditioned model.
    """
    close, target = F.col("close"), F.col(NEXT_CLOSE)
    offsets = [F.col(name) - close for name in ("open", "high", "low")]
    terms = [*offsets, close, F.col("volume"), target - close]
    moments = (
        examples.groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            F.array(*map(F.avg, terms)).alias("means"),
            F.array(
                *(F.covar_pop(a, b) for a, b in combinations_with_replacement(terms, 2))
            ).alias("covariances"),
            F.when(F.min(target) < F.max(target), F.var_pop(target)).alias("variance"),
            F.avg((target - close) ** 2).alias("no_change_error"),
        )
        .where(F.col("examples") >= min_examples)
    )
    solve_udf = F.pandas_udf(
        _solve_normal_equations,
        ", ".join(f"{name} double" for name in ("error", *COEFFICIENTS)),
    )
    mse = F.least("fit.error", "no_change_error")
    return moments.withColumn("fit", solve_udf("means", "covariances")).select(
        "symbol",
        "examples",
        (1 - F.try_divide(mse, "variance")).alias("r_squared"),
        (1 - F.try_divide("no_change_error", "variance")).alias("no_change_r_squared"),
        *(f"fit.{name}" for name in COEFFICIENTS),
    )


def _solve_normal_equations(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
    """Solve a batch of normal equations, using a pseudo-inverse to handle collinear features."""
    mean = np.stack(means)
    num_terms = mean.shape[1]
    cov = np.empty((len(mean), num_terms, num_terms))
    upper = np.triu_indices(num_terms)
    cov[:, upper[0], upper[1]] = cov[:, upper[1], upper[0]] = np.stack(covariances)
    overflowed = ~np.isfinite(cov).all(axis=(1, 2))
    cov[overflowed] = 0
    gram = cov[:, :-1, :-1]
    cross_cov = cov[:, :-1, -1]
    variance = cov[:, -1, -1]

    # An offset from the close is only as precise as the close itself.
    std = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    magnitude = np.hypot(mean[:, :-1], std)
    magnitude[:, :3] += magnitude[:, [3]]
    scale = np.divide(
        1, std, out=np.zeros_like(std), where=std > _NOISE_TOLERANCE * magnitude
    )
    correlation = gram * scale[:, :, None] * scale[:, None, :]
    inverse = np.linalg.pinv(correlation, rcond=_NOISE_TOLERANCE, hermitian=True)
    weights = scale * np.einsum("sij,sj->si", inverse, cross_cov * scale)

    mse = np.maximum(variance - (weights * cross_cov).sum(axis=1), 0)
    intercept = mean[:, -1] - (weights * mean[:, :-1]).sum(axis=1)
    weights[:, 3] += 1 - weights[:, :3].sum(axis=1)
    results = np.column_stack([mse, intercept, weights])
    results[overflowed] = math.nan
    return pd.DataFrame(results, columns=["error", *COEFFICIENTS])
