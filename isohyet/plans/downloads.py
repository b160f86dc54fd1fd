"""Plan downloads for a full backfill. A *granule* is one download unit: a variable's pending days in one period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import (
    day_range,
    runs_to_days,
    last_published_day,
    period_starts,
    runs_contain,
)
from isohyet.functions.geo import Box
from isohyet.functions.keys import (
    DAILY_FILE_KINDS,
    MONTHLY_FILE_URLS,
    granule_key,
    source_url,
)
from isohyet.operators.layout import keep_max_by, repartition_for_parallelism
from isohyet.operators.settings import (
    IS_SERVED_BY_MIRROR,
    get_variable_lookup,
    get_scene_boxes,
    source_period,
)
from isohyet.operators.spatial import join_sheets_to_candidate_boxes
from isohyet.plans.cubes import with_pending_runs
from isohyet.schemas import (
    CUBE_KEYS,
    SERIES_KEYS,
    SLICE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)

# A downloaded file's object key is built from its dataset, host and path.
_FILE_KEY_SQL = "concat_ws('/', dataset_id, regexp_replace(regexp_replace(url, '^[a-z]+:/+', ''), '/+', '/')) AS object_key"

# Queue service request payload for one variable and month. The area is ordered north, west, south, east.
_QUEUE_REQUEST_SQL = """
    to_json(named_struct(
        'product_type', 'reanalysis',
        'variable', array(queue_field),
        'daily_statistic', queue_statistic,
        'time_zone', 'utc+00:00',
        'frequency', '1_hourly',
        'year', array(date_format(month_start, 'yyyy')),
        'month', array(date_format(month_start, 'MM')),
        'day', day_list,
        'area', area))
"""


def get_backlog(
    datasets: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    as_of: date,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return each configured series in existing cubes with its ``pending_runs``, filtered by source ``kinds`` if given.

    The result is partitioned by series, so grouping a series' days downstream needs no extra shuffle.
    """
    variables = get_variable_lookup(
        datasets.where(F.col("source_kind").isin(list(kinds))) if kinds else datasets
    )
    published = variables.withColumns(
        {"range_start": F.col("start_date"), "range_end": last_published_day(as_of)}
    )
    return with_pending_runs(
        repartition_for_parallelism(
            grids.select(*CUBE_KEYS).join(published, "dataset_id"), *SERIES_KEYS
        ),
        ledgers,
    )


def _split_runs(pending: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Split ``pending_runs`` at ``period`` boundaries into one row per segment, with its period start and bounds."""
    runs = pending.selectExpr(*keep_columns, "period", "explode(pending_runs) AS run")
    period_end = """
        CASE period WHEN 'month' THEN last_day(period_start)
                    WHEN 'year' THEN add_months(period_start, 12) - 1
                    ELSE period_start END
    """
    return runs.withColumn(
        "period_start", F.explode(period_starts("array(run)"))
    ).selectExpr(
        "* EXCEPT (run)",
        "greatest(run.run_start, period_start) AS first_day",
        f"least(run.run_end, {period_end}) AS final_day",
    )


def batch_days(pending: DataFrame, period: Column, keys: Sequence[str]) -> DataFrame:
    """Collect ``pending_days`` by ``keys`` and period (day, month or year), identified by ``period_start``."""
    segments = _split_runs(pending.withColumn("period", period), keys)
    days_sql = "sort_array(flatten(collect_list(sequence(first_day, final_day)))) AS pending_days"
    return segments.groupBy("period_start", *keys, "period").agg(F.expr(days_sql))


def build_granule_manifest(
    datasets: DataFrame, grids: DataFrame, ledgers: DataFrame, as_of: date
) -> DataFrame:
    """List the granules for a full backfill, using the mirror for the variables it supports."""
    source = F.expr(
        f"IF(mirror_url IS NOT NULL AND {IS_SERVED_BY_MIRROR}, 'mirror', source_kind)"
    )
    pending = get_backlog(datasets, grids, ledgers, as_of).withColumn("via", source)
    keys = [*SERIES_KEYS, "product", "via"]
    # Most granules cover a single day and need no aggregation.
    daily_granules = pending.where("via = 'daily_files'").select(
        *keys, F.explode(runs_to_days("pending_runs")).alias("period_start")
    )
    granules = batch_days(
        pending.where("via != 'daily_files'"), source_period("via"), keys
    ).unionByName(
        daily_granules.selectExpr(
            "*", "'day' AS period", "array(period_start) AS pending_days"
        )
    )
    return granules.select(
        *SERIES_KEYS,
        granule_key("period_start", "period").alias("granule_key"),
        "via",
        "pending_days",
    )


def source_urls(
    datasets: DataFrame, grids: DataFrame, ledgers: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per source file needed for a full backfill, with its pending slice and scene counts."""
    published_days = day_range("start_date", last_published_day(as_of))
    calendar = get_variable_lookup(datasets).withColumn(
        "obs_date", F.explode(published_days)
    )
    # Build URLs once per configured variable and day to avoid recomputing them for every scene.
    urls = calendar.select(*VARIABLE_DAY_KEYS, source_url().alias("url")).where(
        "url IS NOT NULL"
    )
    pending = repartition_for_parallelism(
        get_backlog(
            datasets, grids, ledgers, as_of, [*DAILY_FILE_KINDS, *MONTHLY_FILE_URLS]
        ),
        *CUBE_KEYS,
    )
    slices = pending.select(
        *SERIES_KEYS, F.explode(runs_to_days("pending_runs")).alias("obs_date")
    ).join(urls, VARIABLE_DAY_KEYS)
    per_scene = slices.groupBy(*CUBE_KEYS, "url").agg(
        *exprs(
            "count(*) AS n", "min(obs_date) AS first_day", "max(obs_date) AS final_day"
        )
    )
    return per_scene.groupBy("dataset_id", "url").agg(
        *exprs(
            "sum(n) AS n_slices",
            "count(*) AS n_scenes",
            "min(first_day) AS first_day",
            "max(final_day) AS final_day",
        )
    )


def plan_shared_source_files(
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Plan one decode per monthly forecast file, with its pending variables and the bounding box of their scenes."""
    pending = get_backlog(
        datasets, grids, ledgers, as_of, ["analysis", "reforecast"]
    ).where("source_file IS NOT NULL")
    months = F.explode(period_starts("pending_runs", "'month'")).alias("month_start")
    granules = pending.join(get_scene_boxes(scenes), "scene").select(
        *SERIES_KEYS, "source_file", "box.*", months
    )
    return granules.groupBy("dataset_id", "source_file", "month_start").agg(
        *exprs(
            "sort_array(collect_set(var_name)) AS var_names",
            "count(DISTINCT scene) AS n_scenes",
            "count(*) AS n_granules",
            "min(west) AS west",
            "min(south) AS south",
            "max(east) AS east",
            "max(north) AS north",
        )
    )


def build_queue_requests(
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build a queue service request per series and month with pending days. Unmapped variables get an error status."""
    pending = get_backlog(datasets, grids, ledgers, as_of, ["queue"])
    months = batch_days(
        pending, F.lit("month"), [*SERIES_KEYS, "queue_field", "queue_statistic"]
    ).join(scenes, "scene")
    request_params = months.selectExpr(
        "*",
        "period_start AS month_start",
        "IF(queue_field IS NULL OR queue_statistic IS NULL, 'error', 'ok') AS status",
        "transform(pending_days, day -> lpad(string(dayofmonth(day)), 2, '0')) AS day_list",
        "array(north, west, south, east) AS area",
    )
    request_sql = f"IF(status = 'ok', {_QUEUE_REQUEST_SQL}, NULL) AS request_json"
    return request_params.selectExpr(
        *SERIES_KEYS, "month_start", "status", "day_list", "area", request_sql
    )


def build_download_manifest(
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    as_of: date,
    queue_url: str | None = None,
) -> DataFrame:
    """List every download for a full backfill with its destination ``object_key``.

    If ``queue_url`` is set, variables the mirror does not support are requested serially from the queue service.
    """
    files = source_urls(datasets, grids, ledgers, as_of).selectExpr(
        "dataset_id",
        "url",
        "string(NULL) AS request_json",
        "false AS is_serial",
        _FILE_KEY_SQL,
    )
    if queue_url is None:
        return files
    mirrored = get_variable_lookup(datasets).where(
        f"mirror_url IS NOT NULL AND {IS_SERVED_BY_MIRROR}"
    )
    queued = (
        build_queue_requests(datasets, scenes, grids, ledgers, as_of)
        .where("status = 'ok'")
        .join(mirrored, VARIABLE_KEYS, "left_anti")
    )
    # Hash the full request into the key so a partial-month response is not reused for a later request with more days.
    requests = queued.withColumn("url", F.lit(queue_url)).selectExpr(
        *SERIES_KEYS,
        "url",
        "request_json",
        "true AS is_serial",
        "concat_ws('/', dataset_id, scene, var_name, concat(month_start, '-', md5(request_json))) AS object_key",
        "transform(day_list, day -> month_start + int(day) - 1) AS asked_days",
    )
    return files.unionByName(requests, allowMissingColumns=True)


def find_candidate_files(files: DataFrame, pending: DataFrame) -> DataFrame:
    """Join each slice in ``pending_runs`` to all ``files`` that cover its date and overlap its ``box``."""
    extent, box = Box.of("extent"), Box.of("box")
    overlapping = join_sheets_to_candidate_boxes(
        files, extent, "file_id", pending, box, on=VARIABLE_KEYS
    ).where(extent.overlaps(box))
    slices = overlapping.withColumn(
        "obs_date", F.explode(day_range("first_day", "final_day"))
    ).where(runs_contain("pending_runs"))
    return slices.select(*SLICE_KEYS, "box", "file_id", "url")


def select_file_per_slice(files: DataFrame, pending: DataFrame) -> DataFrame:
    """Select the file with the highest ``file_id`` from :func:`find_candidate_files` for each pending slice."""
    return keep_max_by(find_candidate_files(files, pending), SLICE_KEYS, ["file_id"])


def filter_files_by_scenes(files: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the distinct files that have a non-empty date range and overlap at least one scene."""
    extent, box = Box.of("extent"), Box.of("box")
    candidates = join_sheets_to_candidate_boxes(
        files.where("first_day <= final_day"),
        extent,
        "file_id",
        get_scene_boxes(scenes),
        box,
    )
    return candidates.where(extent.overlaps(box)).select(*files.columns).distinct()


def build_file_manifest(required_files: DataFrame, source_kind: Column) -> DataFrame:
    """Return one row per ``file_id``, with its object key and the download flags for its source kind."""
    key = F.expr("concat(pmod(file_id, 1000), '/', file_id) AS object_key")
    download_flags = (source_kind == "queue").alias("is_serial"), (
        source_kind == "daily_files"
    ).alias("is_daily")
    return required_files.select(
        "file_id", "dataset_id", "url", key, *download_flags
    ).distinct()


def forecast_files(
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the monthly forecast files needed by pending series, each with its download ``object_key``."""
    required_files = plan_shared_source_files(datasets, scenes, grids, ledgers, as_of)
    with_urls = required_files.join(
        get_variable_lookup(datasets), ["dataset_id", "source_file"]
    ).withColumn("url", source_url("month_start"))
    return (
        with_urls.where("url IS NOT NULL")
        .selectExpr("dataset_id", "source_file", _FILE_KEY_SQL)
        .distinct()
    )
