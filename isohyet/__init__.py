"""Ingest, maintain and analyse daily gridded climate data on Spark, and publish it as tiles."""

import sys

from pyspark import cloudpickle
from isohyet.jobs.tile_sync import sync_tiles
from isohyet.plans.requests import RequestError, RunRequest
from isohyet.sources.cube_store import CubeStore
from isohyet.sources.tables import Tables
from isohyet.sources.tile_archive import TileArchive

__all__ = [
    "CubeStore",
    "RequestError",
    "RunRequest",
    "Tables",
    "TileArchive",
    "sync_tiles",
]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
