"""Standardized Precipitation Index (SPI) computed from monthly means (McKee, Doesken and Kleist, 1993)."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.cells import LOCATION_KEYS
from isohyet.functions import exprs

MIN_YEARS = 2
MIN_WET_MONTHS = 10
PROBABILITY_LIMITS = (0.001, 0.999)

# Above this shape the gamma series needs too many terms, and the cube-root approximation is accurate to 1e-8.
_LARGE_SHAPE = 1e6


def fit_gamma_distributions(months: DataFrame) -> DataFrame:
    """Compute the dry-month fraction and a method-of-moments gamma fit to wet months, per scene and calendar month."""
    grouped = months.selectExpr(
        "*", "IF(month_mean > 0, month_mean, NULL) AS wet"
    ).groupBy("scene", F.expr("month(month_start) AS month_no"))
    moments = grouped.agg(
        *exprs(
            f"max(year(month_start)) - min(year(month_start)) + 1 >= {MIN_YEARS} AS has_years",
            f"count(wet) >= {MIN_WET_MONTHS} AND min(wet) < max(wet) AS has_spread",
            "1 - count(wet) / count(*) AS dry_share",
            "avg(wet) AS mean",
            "var_samp(wet) AS variance",
        )
    )
    return moments.where("has_years AND has_spread AND variance > 0").selectExpr(
        "scene",
        "month_no",
        "dry_share",
        "mean * mean / variance AS shape",
        "variance / mean AS scale",
    )


def score_months(months: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute each month's cumulative ``probability`` under its fitted distribution, and the equivalent z-score."""

    @F.pandas_udf("probability DOUBLE, drought_score DOUBLE")
    def score(
        dry_share: pd.Series, shape: pd.Series, scaled_mean: pd.Series
    ) -> pd.DataFrame:
        cdf = dry_share + (1 - dry_share) * gamma_cdf(
            shape.to_numpy(), scaled_mean.to_numpy()
        )
        probability = cdf.clip(*PROBABILITY_LIMITS)
        return pd.DataFrame(
            {
                "probability": probability,
                "drought_score": normal_quantile(probability.to_numpy()),
            }
        )

    joined = months.withColumn("month_no", F.month("month_start")).join(
        distributions, ["scene", "month_no"]
    )
    scored = joined.withColumn(
        "scored", score("dry_share", "shape", F.expr("month_mean / scale"))
    )
    return scored.select(*LOCATION_KEYS, "month_start", "month_mean", "scored.*")


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the regularized lower incomplete gamma function by power series (Wilson-Hilferty for large shapes)."""
    result = np.zeros(len(x))
    series_mask = (x > 0) & (shape <= _LARGE_SHAPE)
    approx_mask = (x > 0) & (shape > _LARGE_SHAPE)

    a = shape[series_mask]
    # Cap x, since this far above the mean the result is 1 to machine precision.
    z = np.minimum(x[series_mask], a + 10 * np.sqrt(a) + 40)
    unique_shapes, shape_indices = np.unique(a, return_inverse=True)
    term = np.exp(
        a * np.log(z)
        - z
        - np.array([math.lgamma(value + 1) for value in unique_shapes])[shape_indices]
    )
    total = term.copy()
    unconverged = np.arange(len(a))
    n = 0
    while unconverged.size:
        n += 1
        term[unconverged] *= z[unconverged] / (a[unconverged] + n)
        total[unconverged] += term[unconverged]
        unconverged = unconverged[term[unconverged] > 1e-17 * total[unconverged]]
    result[series_mask] = total

    variance = 1 / (9 * shape[approx_mask])
    standardized = (
        np.cbrt(x[approx_mask] / shape[approx_mask]) - 1 + variance
    ) / np.sqrt(variance)
    if len(standardized):
        # Half the square of a standard normal variable is gamma-distributed with shape 1/2.
        central_probability = gamma_cdf(
            np.full(len(standardized), 0.5), standardized**2 / 2
        )
        result[approx_mask] = (1 + np.sign(standardized) * central_probability) / 2
    return result


def normal_quantile(probability: np.ndarray) -> np.ndarray:
    """Approximate the inverse standard normal CDF by Taylor expansion around the nearest tabulated node.

    Probabilities must be within ``PROBABILITY_LIMITS``.
    """
    nodes = np.linspace(-3.2, 3.2, 2049)
    node_cdf = np.array([NormalDist().cdf(node) for node in nodes])
    nearest = np.searchsorted((node_cdf[:-1] + node_cdf[1:]) / 2, probability)
    z = nodes[nearest]
    step = (probability - node_cdf[nearest]) * math.sqrt(math.tau) * np.exp(z**2 / 2)
    return z + step + z * step**2 / 2 + (1 + 2 * z**2) * step**3 / 6
