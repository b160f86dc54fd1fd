"""Compare two editions of a rainfall product and fit a linear correction from the old one to the new."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.cells import (
    LOCATION_KEYS,
    WET_DAY_MM,
    Variable,
    month_start,
    pivot_series,
    filter_variables,
)
from isohyet.functions import exprs
from isohyet.operators.pruning import Cells


def pair_editions(cells: Cells, old: Variable, new: Variable) -> DataFrame:
    """Pair ``old`` and ``new`` values by scene, cell and day, keeping only rows where both have data."""
    pairs = pivot_series(
        filter_variables(cells, old, new),
        [*LOCATION_KEYS, "obs_date"],
        old=old.matches(),
        new=new.matches(),
    )
    return pairs.selectExpr(
        *LOCATION_KEYS, "obs_date", "double(old) AS old", "double(new) AS new"
    )


def compare(pairs: DataFrame) -> DataFrame:
    """Compute the bias, RMSE and number of wet/dry mismatches between the editions, per scene and month."""
    return pairs.groupBy("scene", month_start()).agg(
        *exprs(
            "count(*) AS n_pairs",
            "avg(new - old) AS bias",
            "sqrt(avg((new - old) * (new - old))) AS rmse",
            f"count_if((old >= {WET_DAY_MM}D) != (new >= {WET_DAY_MM}D)) AS n_wet_flips",
        )
    )


def fit_correction(pairs: DataFrame, before: date, min_pairs: int = 20) -> DataFrame:
    """Fit a least-squares regression of ``new`` on ``old`` for each cell, training on days earlier than ``before``."""
    fitted = (
        pairs.where(F.col("obs_date") < before)
        .groupBy(*LOCATION_KEYS)
        .agg(
            *exprs(
                "count(*) AS n_train",
                "min(old) < max(old) AS varies",
                "regr_slope(new, old) AS slope",
                "regr_intercept(new, old) AS intercept",
            )
        )
    )
    return fitted.where(f"n_train >= {min_pairs} AND varies").drop("varies")


def score_correction(model: DataFrame, pairs: DataFrame, since: date) -> DataFrame:
    """Compute each cell's raw and corrected RMSE from ``since`` onwards. Negative predictions are clipped to 0."""
    errors = (
        pairs.where(F.col("obs_date") >= since)
        .join(model, LOCATION_KEYS)
        .selectExpr(
            *LOCATION_KEYS,
            "new - old AS raw",
            "new - greatest(intercept + slope * old, 0) AS corrected",
        )
    )
    scores = errors.groupBy(*LOCATION_KEYS).agg(
        *exprs(
            "count(*) AS n_test",
            "sqrt(avg(raw * raw)) AS raw_rmse",
            "sqrt(avg(corrected * corrected)) AS model_rmse",
        )
    )
    return model.join(scores, LOCATION_KEYS, "left").selectExpr(
        *LOCATION_KEYS,
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        "slope",
        "intercept",
        "raw_rmse",
        "model_rmse",
    )
