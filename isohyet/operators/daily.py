"""Aggregate hourly and forecast fields to daily values.

Sources contain duplicate rows, and deduplicating first would shuffle every sample. Instead, each sample is
assigned a time slot within its cell and day, so one aggregation both deduplicates and computes the daily value.

An hourly day has 25 slots, from its midnight to the next. The *calendar* span is slots 0 to 23. The
*hour-ending* span, for accumulations timestamped at the end of their hour, is slots 1 to 24.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.geo import wrap_longitude
from isohyet.functions.values import has_data, nan_to_null
from isohyet.operators.layout import broadcast_if_small
from isohyet.operators.slots import Span, fill_slots
from isohyet.schemas import CELL_KEYS, FORECAST_FIELD_KEYS, MIRROR_FIELD_KEYS

MIRROR_PIXEL_SIZE_DEG = 0.25
HOURS_PER_DAY = 24
CYCLE_HOURS = 6

CALENDAR_SPAN = Span(range(HOURS_PER_DAY))
HOUR_ENDING_SPAN = Span(range(1, HOURS_PER_DAY + 1))
FULL_DAY_SPAN = Span(range(HOURS_PER_DAY + 1))

# SQL for a variable's slot bitmask and its daily value, both selected by its ``hourly_statistic``.
STATISTIC_MASK_SQL = (
    f"IF(hourly_statistic = 'sum', {HOUR_ENDING_SPAN.bits}, {CALENDAR_SPAN.bits})"
)
STATISTIC_VALUE_SQL = f"""
    float(CASE hourly_statistic WHEN 'max' THEN {CALENDAR_SPAN.max}
                                WHEN 'mean' THEN {CALENDAR_SPAN.mean}
                                WHEN 'sum' THEN {HOUR_ENDING_SPAN.sum} END)
"""


def select_mirror_rows(fields: DataFrame, cadence: str) -> DataFrame:
    """Select the mirror's ``hourly`` or ``daily`` rows, wrapping longitudes and converting NaN to null."""
    return _normalize_rows(fields.where(F.col("cadence") == cadence).drop("cadence"))


def _normalize_rows(df: DataFrame) -> DataFrame:
    return df.withColumns({"lon": wrap_longitude(), "val": nan_to_null()})


def with_hour_slots(hourly: DataFrame) -> DataFrame:
    """Add ``obs_date`` and ``slot``. Midnight yields two rows: slot 0 of its day and slot 24 of the previous day."""
    with_hour = hourly.selectExpr("*", "hour(valid_time) AS hour")
    return with_hour.selectExpr(
        "*", "explode(IF(hour = 0, array(0, 1), array(0))) AS days_back"
    ).selectExpr(
        "* EXCEPT (valid_time, hour, days_back)",
        "date(valid_time) - days_back AS obs_date",
        f"hour + days_back * {HOURS_PER_DAY} AS slot",
    )


def counts(span: Span) -> str:
    """Return a SQL predicate: the field has every hour of the span across its cells, and this cell has at least one."""
    return f"({span.all_in('field_seen')} AND {span.any_in('seen')})"


def _aggregate_cell_days(
    samples: DataFrame, field_keys: Sequence[str], span: Span
) -> DataFrame:
    return fill_slots(samples, [*field_keys, "obs_date", *CELL_KEYS], span)


def _aggregate_field_days(samples: DataFrame, field_keys: Sequence[str]) -> DataFrame:
    """Compute ``field_seen`` per field and day: a bitmask of slots present in any cell. Cell data is not read."""
    return samples.groupBy(*field_keys, "obs_date").agg(
        *exprs("bit_or(shiftleft(1, slot)) AS field_seen")
    )


def aggregate_hourly_by_day(
    hourly: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Aggregate into slots per field, day and cell, with the bitmasks ``seen`` (cell) and ``field_seen`` (field).

    If given, only ``subset`` is aggregated. Completeness is still evaluated on all of ``hourly``.
    """
    cell_days = _aggregate_cell_days(
        with_hour_slots(hourly if subset is None else subset),
        MIRROR_FIELD_KEYS,
        FULL_DAY_SPAN,
    )
    return cell_days.join(
        _aggregate_field_days(with_hour_slots(hourly), MIRROR_FIELD_KEYS),
        [*MIRROR_FIELD_KEYS, "obs_date"],
    )


def check_hour_completeness(fields: DataFrame) -> DataFrame:
    """Report hourly completeness per field and day, for the calendar day (shift 0) and hour-ending day (shift 1)."""
    days = _aggregate_field_days(
        with_hour_slots(select_mirror_rows(fields, "hourly")), MIRROR_FIELD_KEYS
    )
    spans = days.selectExpr("*", "explode(array(0, 1)) AS shift_hours").selectExpr(
        "*",
        f"filter(sequence(shift_hours, shift_hours + {HOURS_PER_DAY - 1}), h -> getbit(field_seen, h) = 0) AS absent",
    )
    return spans.where(f"size(absent) < {HOURS_PER_DAY}").selectExpr(
        *MIRROR_FIELD_KEYS,
        "shift_hours",
        "obs_date",
        f"{HOURS_PER_DAY} - size(absent) AS n_hours",
        "size(absent) = 0 AS is_complete",
        "transform(absent, h -> CAST(obs_date AS TIMESTAMP_NTZ) + make_dt_interval(0, h)) AS absent_times",
    )


def daily_statistics(fields: DataFrame) -> DataFrame:
    """Compute the calendar-day max and mean and the hour-ending sum, each only where the field's span is complete."""
    days = aggregate_hourly_by_day(select_mirror_rows(fields, "hourly")).where(
        f"{counts(CALENDAR_SPAN)} OR {counts(HOUR_ENDING_SPAN)}"
    )
    return days.selectExpr(
        *MIRROR_FIELD_KEYS,
        "obs_date",
        *CELL_KEYS,
        f"IF({counts(CALENDAR_SPAN)}, {CALENDAR_SPAN.max}, NULL) AS day_max",
        f"IF({counts(CALENDAR_SPAN)}, float({CALENDAR_SPAN.mean}), NULL) AS day_mean",
        f"IF({counts(HOUR_ENDING_SPAN)}, float({HOUR_ENDING_SPAN.sum}), NULL) AS day_sum",
    )


def get_published_daily_values(fields: DataFrame) -> DataFrame:
    """Return the mirror's precomputed daily values, deduplicated."""
    daily_rows = select_mirror_rows(fields, "daily").withColumn(
        "obs_date", F.expr("date(valid_time)")
    )
    return daily_rows.groupBy(*MIRROR_FIELD_KEYS, "obs_date", *CELL_KEYS).agg(
        F.max("val").alias("val")
    )


def compare_with_published(fields: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare means derived from hourly rows with the source's published daily values, per field and day."""
    join_keys = [*MIRROR_FIELD_KEYS, "obs_date", *CELL_KEYS]
    daily_fields = (
        select_mirror_rows(fields, "daily").select(*MIRROR_FIELD_KEYS).distinct()
    )
    hourly = select_mirror_rows(fields, "hourly").join(
        broadcast_if_small(daily_fields, daily_fields.count()),
        MIRROR_FIELD_KEYS,
        "left_semi",
    )
    derived = (
        aggregate_hourly_by_day(hourly)
        .where(counts(CALENDAR_SPAN))
        .selectExpr(*join_keys, f"{CALENDAR_SPAN.mean} AS derived")
    )
    diffs = derived.join(
        get_published_daily_values(fields.where(has_data())), join_keys
    ).selectExpr(*join_keys, "abs(derived - val) AS gap")
    diff_stats = diffs.groupBy(*MIRROR_FIELD_KEYS, "obs_date").agg(
        *exprs(
            "count(gap) AS n_pairs",
            "avg(gap) AS mean_abs_diff",
            "max(gap) AS max_abs_diff",
        ),
        F.count_if(F.col("gap") > tolerance).alias("n_off"),
    )
    return diff_stats.where("n_pairs > 0")


def with_valid_time(forecasts: DataFrame) -> DataFrame:
    """Add ``valid_time`` to forecast rows, wrapping longitudes and converting NaN to null."""
    return _normalize_rows(forecasts).selectExpr(
        "*", "cycle_time + make_dt_interval(0, step_hours) AS valid_time"
    )


def flatten_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one time series per field and cell. Where cycles overlap, use the shortest step, even if it has no data."""
    grouped = with_valid_time(forecasts).groupBy(
        *FORECAST_FIELD_KEYS, "valid_time", *CELL_KEYS
    )
    return grouped.agg(
        *exprs("min(step_hours) AS step_hours", "min_by(val, step_hours) AS val")
    )


def select_analyses(forecasts: DataFrame) -> DataFrame:
    """Select each cycle's analysis: step 0, or every row if there is no ``step_hours`` column."""
    return (
        forecasts.where("step_hours = 0")
        if "step_hours" in forecasts.columns
        else forecasts
    )


def _with_analysis_slots(forecasts: DataFrame) -> DataFrame:
    slot_sql = f"int(hour(cycle_time) DIV {CYCLE_HOURS}) AS slot"
    return select_analyses(forecasts).selectExpr(
        "*", "date(cycle_time) AS obs_date", "trunc(obs_date, 'MM') AS month", slot_sql
    )


def _get_analysis_spans(forecasts: DataFrame, field_keys: Sequence[str]) -> DataFrame:
    days = F.expr("sequence(min(obs_date), max(obs_date)) AS days")
    return _with_analysis_slots(forecasts).groupBy(*field_keys, "month").agg(days)


def get_analysis_days(
    forecasts: DataFrame, field_keys: Sequence[str] = FORECAST_FIELD_KEYS
) -> DataFrame:
    """Return every date from the first analysis to the last, per field and month."""
    return _get_analysis_spans(forecasts, field_keys).selectExpr(
        *field_keys, "explode(days) AS obs_date"
    )


def compute_analysis_means(
    forecasts: DataFrame,
    subset: DataFrame | None = None,
    field_keys: Sequence[str] = FORECAST_FIELD_KEYS,
) -> DataFrame:
    """Compute calendar-day means of the six-hourly analyses, including for incomplete days.

    Every cell gets a row for each date in :func:`get_analysis_days`, with null on days without an analysis. If given,
    only ``subset`` is aggregated, and ``forecasts`` just determines which cycles and steps exist.
    """
    cycle_span = Span(range(HOURS_PER_DAY // CYCLE_HOURS))
    field_month_keys = [*field_keys, "month"]
    cell_days = _aggregate_cell_days(
        _with_analysis_slots(_normalize_rows(forecasts if subset is None else subset)),
        field_month_keys,
        cycle_span,
    )
    mean_aggs = exprs(
        f"map_from_entries(collect_list(struct(obs_date, float({cycle_span.mean})))) AS means"
    )
    spans = _get_analysis_spans(forecasts, field_keys)
    cell_months = (
        cell_days.groupBy(*field_month_keys, *CELL_KEYS)
        .agg(*mean_aggs)
        .join(spans, field_month_keys)
    )
    dense_days = cell_months.selectExpr("*", "explode(days) AS obs_date")
    return dense_days.selectExpr(
        *field_keys, "obs_date", *CELL_KEYS, "means[obs_date] AS val"
    )


def _with_reforecast_slots(forecasts: DataFrame) -> DataFrame:
    # An analysis has the same valid time as the previous cycle's last step, so analyses use separate slots.
    return forecasts.selectExpr(
        "*",
        "cycle_time + make_dt_interval(0, step_hours - 1) AS hour_start",
        "date(hour_start) AS obs_date",
        f"IF(step_hours > 0, hour(hour_start), {HOURS_PER_DAY} + int(hour(hour_start) DIV {CYCLE_HOURS})) AS slot",
    )


def get_reforecast_days(
    forecasts: DataFrame, field_keys: Sequence[str] = FORECAST_FIELD_KEYS
) -> DataFrame:
    """Return the hour-ending days on which each field has exactly 24 (cycle, step) pairs."""
    days = _aggregate_field_days(_with_reforecast_slots(forecasts), field_keys)
    return days.where(f"bit_count(field_seen) = {HOURS_PER_DAY}").drop("field_seen")


def compute_reforecast_means(
    forecasts: DataFrame,
    subset: DataFrame | None = None,
    field_keys: Sequence[str] = FORECAST_FIELD_KEYS,
) -> DataFrame:
    """Compute daily means for the dates returned by :func:`get_reforecast_days`.

    If given, only ``subset`` is aggregated, and ``forecasts`` just determines which cycles and steps exist.
    """
    cycle_step_span = Span(range(HOURS_PER_DAY + HOURS_PER_DAY // CYCLE_HOURS))
    cell_days = _aggregate_cell_days(
        _with_reforecast_slots(
            _normalize_rows(forecasts if subset is None else subset)
        ),
        field_keys,
        cycle_step_span,
    )
    complete_days = cell_days.join(
        get_reforecast_days(forecasts, field_keys), [*field_keys, "obs_date"]
    )
    return complete_days.selectExpr(
        *field_keys, "obs_date", *CELL_KEYS, f"float({cycle_step_span.mean}) AS val"
    )
