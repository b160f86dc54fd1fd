"""Define run requests and resolve them to variables, date ranges and scenes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isohyet.functions.days import last_published_day
from isohyet.functions.tiles import DEFAULT_TILE_SIZE
from isohyet.operators.settings import (
    explode_variables,
    explode_settings,
    get_scene_boxes,
)
from isohyet.schemas import CUBE_KEYS, VARIABLE_KEYS


class RequestError(ValueError):
    """Raised when a request contains an unknown name or a date range with no published days."""


@dataclass(frozen=True)
class RunRequest:
    """Parameters for a load, plan or audit. Omitting the dataset, variables or scenes selects all of them.

    The date range ends at ``final_day`` or the last day published by ``as_of``, whichever is earlier. It starts at
    ``first_day``. If that is omitted, it covers only the end date, or the dataset's full history with ``from_start``.

    Processed days are skipped. ``retry_missing`` retries days previously missing at the source, and ``overwrite``
    reprocesses all days. ``workers`` limits concurrent requests to a source. Downloaded files are deleted when the run
    finishes unless ``keep_downloads`` is set. With ``respect_end``, audits do not count days after a dataset's end
    date as late.
    """

    as_of: date
    dataset_id: str | None = None
    variables: Sequence[str] = ()
    scenes: Sequence[str] = ()
    first_day: date | None = None
    final_day: date | None = None
    from_start: bool = False
    bbox: Sequence[float] | None = None
    source: str | None = None
    overwrite: bool = False
    retry_missing: bool = False
    workers: int | None = None
    respect_end: bool = False
    keep_downloads: bool = False


@dataclass(frozen=True)
class VariableSelection:
    """The variables resolved from a request, with their settings, ``range_start`` and ``range_end``.

    Settings are read once and kept in memory, so a job sees a consistent snapshot. ``rows`` provides the
    literal filter values that source scans use for file pruning.
    """

    datasets: DataFrame
    variables: DataFrame
    rows: Sequence[Row]

    def settings(self, *columns: str) -> DataFrame:
        """Return the selected variables and the given settings columns as a broadcast lookup table."""
        return F.broadcast(self.variables.selectExpr(*VARIABLE_KEYS, *columns))

    def among(self, name: str, setting: str | None = None) -> Column:
        """Build an ``IN`` predicate matching a source column against the selected variables' values for a setting."""
        return F.col(name).isin(
            sorted({row[setting or name] for row in self.rows} - {None})
        )

    @property
    def nodata(self) -> Column:
        """The nodata sentinel for each row's dataset, looked up in a literal map to avoid a join."""
        nodata_by_dataset = {row.dataset_id: row.nodata for row in self.rows}
        sentinels = F.create_map(
            *(F.lit(item) for entry in nodata_by_dataset.items() for item in entry)
        )
        return sentinels.cast("MAP<STRING, DOUBLE>")[F.col("dataset_id")]

    @property
    def largest_tile_size(self) -> int:
        return max(
            (row.tile_size_deg or DEFAULT_TILE_SIZE for row in self.rows),
            default=DEFAULT_TILE_SIZE,
        )

    def span(self, default: date) -> tuple[date, date]:
        """Return the earliest start and latest end date, or ``default`` for both if no variables are selected."""
        starts = [row.range_start for row in self.rows]
        ends = [row.range_end for row in self.rows]
        return min(starts, default=default), max(ends, default=default)

    def limited_to(self, first_day: date, final_day: date) -> VariableSelection:
        """Clamp each variable's range to the given dates, dropping variables whose range becomes empty."""
        bounds = {
            "range_start": F.greatest("range_start", F.lit(first_day)),
            "range_end": F.least("range_end", F.lit(final_day)),
        }
        return replace(
            self,
            variables=self.variables.withColumns(bounds).where(
                "range_start <= range_end"
            ),
        )

    def within_range(self, df: DataFrame) -> DataFrame:
        """Filter to rows of the selected variables whose ``obs_date`` is within that variable's date range."""
        with_ranges = df.join(self.settings("range_start", "range_end"), VARIABLE_KEYS)
        return with_ranges.where("obs_date BETWEEN range_start AND range_end").drop(
            "range_start", "range_end"
        )

    def series(self, scenes: DataFrame, cubes: DataFrame | None = None) -> DataFrame:
        """Return one row per variable and scene with its ``box`` and range, limited to existing ``cubes`` if given."""
        settings = self.variables.select(
            *VARIABLE_KEYS, "var_no", "problem", "range_start", "range_end"
        )
        if cubes is None:
            return explode_settings(get_scene_boxes(scenes), settings)
        return (
            cubes.select(*CUBE_KEYS)
            .join(get_scene_boxes(scenes), "scene")
            .join(F.broadcast(settings), "dataset_id")
        )


def clamp_range(
    as_of: Column, first_day: Column, final_day: Column
) -> dict[str, Column]:
    """Build ``range_start`` and ``range_end`` by clamping the requested dates to the dataset's published range."""
    end = F.least(final_day, last_published_day(as_of))
    return {
        "range_start": F.greatest(F.coalesce(first_day, end), "start_date"),
        "range_end": end,
    }


def select_variables(
    request: RunRequest,
    datasets: DataFrame,
    condition: str = "true",
    problem: str = "NULL",
) -> VariableSelection:
    """Validate a request against the settings and select the requested variables that match a SQL ``condition``.

    ``problem`` is a SQL expression giving the reason a selected variable cannot be loaded, or null if it can.
    """
    first_day = (
        F.col("start_date")
        if request.from_start and not request.first_day
        else F.lit(request.first_day)
    )
    bounds = clamp_range(
        F.lit(request.as_of),
        first_day.cast("date"),
        F.lit(request.final_day).cast("date"),
    )
    with_ranges = filter_by_request(
        explode_variables(datasets), replace(request, variables=())
    ).withColumns(bounds)
    is_selected = f"range_start <= range_end AND ({condition})"
    settings = with_ranges.selectExpr(
        "*", f"string({problem}) AS problem", f"{is_selected} AS chosen"
    ).toArrow()
    rows = [Row(**row) for row in settings.to_pylist()]
    _validate_request(request, rows)
    selected = [
        row
        for row in rows
        if row.chosen and (not request.variables or row.var_name in request.variables)
    ]

    def to_dataframe(records: Collection[Row], columns: list[str]) -> DataFrame:
        table = pa.Table.from_pylist([row.asDict() for row in records], settings.schema)
        return datasets.sparkSession.createDataFrame(table.select(columns))

    per_dataset = to_dataframe(
        {row.dataset_id: row for row in selected}.values(), datasets.columns
    )
    return VariableSelection(
        per_dataset,
        to_dataframe(selected, settings.drop_columns("vars").column_names),
        selected,
    )


def _validate_request(request: RunRequest, variables: Sequence[Row]) -> None:
    if request.dataset_id and not variables:
        raise RequestError(f"unknown dataset: {request.dataset_id}")
    if unknown := set(request.variables) - {row.var_name for row in variables}:
        raise RequestError(f"unknown variables: {', '.join(sorted(unknown))}")
    if request.dataset_id and (start := variables[0].range_start) > (
        end := variables[0].range_end
    ):
        raise RequestError(f"no published days in the range: {start} is after {end}")


def select_scenes(request: RunRequest, scenes: DataFrame) -> DataFrame:
    """Return the requested scenes, or all scenes if none are specified."""
    if not request.scenes:
        return scenes
    selected = filter_by_request(scenes, request)
    unknown = set(request.scenes) - {
        row.scene for row in selected.select("scene").collect()
    }
    if unknown:
        raise RequestError(f"unknown scenes: {', '.join(sorted(unknown))}")
    return selected


def filter_by_request(df: DataFrame, request: RunRequest) -> DataFrame:
    """Filter by the request's dataset, variables and scenes, skipping filters whose column is not in ``df``."""
    filters = {
        "dataset_id": request.dataset_id and [request.dataset_id],
        "var_name": request.variables,
        "scene": request.scenes,
    }
    for name, values in filters.items():
        if values and name in df.columns:
            df = df.where(F.col(name).isin(list(values)))
    return df


def restrict_datasets_to_request(datasets: DataFrame, request: RunRequest) -> DataFrame:
    """Return the requested datasets with their variables and date ranges restricted to the request."""
    overrides = {
        "start_date": F.greatest("start_date", F.lit(request.first_day)),
        "end_date": F.least("end_date", F.lit(request.final_day)),
    }
    if request.variables:
        overrides["vars"] = F.filter(
            "vars", lambda variable: variable.var_name.isin(list(request.variables))
        )
    return filter_by_request(datasets, request).withColumns(overrides)


def select_datasets_to_audit(request: RunRequest, datasets: DataFrame) -> DataFrame:
    """Return the requested datasets. With ``respect_end``, extend ``lag_days`` to cover the days since each ended."""
    selected = filter_by_request(datasets, request)
    expected_lag = F.datediff(F.lit(request.as_of), last_published_day(request.as_of))
    return (
        selected.withColumn("lag_days", expected_lag)
        if request.respect_end
        else selected
    )
