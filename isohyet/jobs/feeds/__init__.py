"""Feeds convert data from each source kind into cube slices or map tiles.

A job plans the pending work, calls a feed and records the outcomes. The feed reads only
the requested variables, dates and area.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from isohyet.jobs.feeds.base import Demand, Feed
from isohyet.jobs.feeds.files import GeoTiffFeed, GribFeed
from isohyet.jobs.feeds.grids import GridFeed
from isohyet.jobs.feeds.queue import QueueFeed
from isohyet.jobs.feeds.sheets import AdapterFeed, RasterFeed
from isohyet.jobs.forecast_files import require_codes
from isohyet.plans.requests import RequestError, RunRequest, select_variables
from isohyet.sources import adapters
from isohyet.sources.gridded import GridSource
from isohyet.sources.origins import Origin
from isohyet.sources.tables import Tables

__all__ = [
    "AdapterFeed",
    "Demand",
    "Feed",
    "GeoTiffFeed",
    "GribFeed",
    "GridFeed",
    "QueueFeed",
    "RasterFeed",
    "registered_feed",
]

_BUILT_IN = {
    RasterFeed.name: lambda tables: RasterFeed(tables.day_rasters),
    QueueFeed.name: lambda tables: QueueFeed(tables.granule_fetches, tables.scenes),
}


def registered_feed(name: str, workers: int | None = None) -> Feed:
    """Create a feed for the source registered as ``name``."""
    if name not in adapters.REGISTERED:
        raise RequestError(f"no source is registered as {name!r}")
    source = adapters.find(name)
    return (GridFeed if isinstance(source, GridSource) else AdapterFeed)(
        name, source, workers
    )
