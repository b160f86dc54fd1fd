"""Per-cell linear trend and annual seasonality."""

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from isohyet.functions import exprs
from isohyet.schemas import CELL_KEYS, SERIES_KEYS

DAYS_PER_YEAR = 365.25

_PREDICTORS = ("t", "c", "s")


def fit_seasonal_trend(
    values: DataFrame, origin: date, min_days: int = 730
) -> DataFrame:
    """Fit ``base_val + trend_per_year*t + cos_term*cos(2*pi*t) + sin_term*sin(2*pi*t)``, t in years from ``origin``.

    A single aggregation computes each cell's means and covariances, which give the least-squares fit and its
    ``rmse`` in closed form. No time series is collected, and the input is scanned only once.
    """
    keys = [*SERIES_KEYS, *CELL_KEYS]
    terms = (*_PREDICTORS, "y")
    samples = _with_predictors(values, origin).selectExpr(
        *keys, *_PREDICTORS, "double(val) AS y"
    )
    moments = samples.groupBy(*keys).agg(
        *exprs("count(*) AS n_days", *(f"avg({term}) AS {term}" for term in terms)),
        *exprs(
            *(
                f"covar_pop({a}, {b}) AS {_covariance_name(a, b)}"
                for a, b in combinations_with_replacement(terms, 2)
            )
        ),
    )
    coefficients = moments.where(f"n_days >= {min_days}").selectExpr(
        "*",
        f"{_coefficient_sql('t')} AS trend_per_year",
        f"{_coefficient_sql('c')} AS cos_term",
        f"{_coefficient_sql('s')} AS sin_term",
    )
    return coefficients.selectExpr(
        *keys,
        "n_days",
        "y - trend_per_year * t - cos_term * c - sin_term * s AS base_val",
        "trend_per_year",
        "cos_term",
        "sin_term",
        "hypot(cos_term, sin_term) AS amplitude",
        "sqrt(greatest(cov_yy - trend_per_year * cov_ty - cos_term * cov_cy - sin_term * cov_sy, 0)) AS rmse",
    )


def detrend(
    values: DataFrame, model: DataFrame, origin: date, as_of: date
) -> DataFrame:
    """Add ``detrended``, each value adjusted to the trend level at ``as_of``, and its ``residual`` from the fit."""
    fitted = _with_predictors(values, origin).join(model, [*SERIES_KEYS, *CELL_KEYS])
    return fitted.selectExpr(
        *values.columns,
        f"val + trend_per_year * ({(as_of - origin).days / DAYS_PER_YEAR}D - t) AS detrended",
        "val - (base_val + trend_per_year * t + cos_term * c + sin_term * s) AS residual",
    )


def _with_predictors(values: DataFrame, origin: date) -> DataFrame:
    elapsed_years = f"datediff(obs_date, DATE '{origin}') / {DAYS_PER_YEAR}D AS t"
    return values.selectExpr(
        "*", elapsed_years, "cos(2 * pi() * t) AS c", "sin(2 * pi() * t) AS s"
    )


def _covariance_name(a: str, b: str) -> str:
    return "cov_" + "".join(sorted(a + b))


def _coefficient_sql(predictor: str) -> str:
    """Build the SQL for a predictor's coefficient by applying Cramer's rule to the normal equations."""
    numerator_columns = ["y" if name == predictor else name for name in _PREDICTORS]
    return f"try_divide({_determinant_sql(numerator_columns)}, {_determinant_sql(list(_PREDICTORS))})"


def _determinant_sql(columns: list[str]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_name(row, name) for name in columns] for row in _PREDICTORS
    )
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
