"""Job and report entry points. Each takes a session and a data directory (or its tables) and returns a DataFrame.

These functions are thin wrappers that pass tables to the library. Those that write take an ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``; the data directory is never modified. Rerunning a load
or stream with the same ``out_dir`` resumes it.
"""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from isohyet.plans.requests import RequestError

_SQL_DIR = files(__name__) / "sql"
_SHARED_CTES_NAME = "shared_steps"


def find_query(name: str) -> Callable[..., DataFrame]:
    """Look up a public query function by name in this package's modules."""
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        query = getattr(import_module(module.name), name, None)
        if getattr(query, "__module__", None) == module.name and not name.startswith(
            "_"
        ):
            return query
    raise RequestError(f"unknown query: {name}")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    names = (
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_CTES_NAME)


def load_duckdb_sql(name: str) -> str:
    """Load the unoptimized DuckDB SQL that tests compare a query against. It reads views named after the tables."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs so that the SQL statement can reference them."""
    return f"{(_SQL_DIR / f'{_SHARED_CTES_NAME}.sql').read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement})"
