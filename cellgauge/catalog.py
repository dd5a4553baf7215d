"""Registry of built-in jobs, which run on a directory of tables, and their SQL definitions."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "cellgauge.ledger",
    "cellgauge.models",
    "cellgauge.plans",
    "cellgauge.streaming",
)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def jobs() -> dict[str, Job]:
    """Discover all network data jobs and return them keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_job_sql(function: Job) -> str | None:
    """Return the DuckDB query that defines the job's expected output, or None if there is none.

    The query is read from `<job name>.sql` next to the job's module and prefixed with the shared views.
    """
    package = function.__module__.rpartition(".")[0]
    query_file = resources.files(package) / f"{function.__name__}.sql"
    if not query_file.is_file():
        return None
    views_file = resources.files("cellgauge.sources") / "typed_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
