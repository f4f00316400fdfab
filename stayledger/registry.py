"""Discovery of jobs and their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from stayledger import jobs, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all ``(spark, source, target)`` functions in the job and streaming packages, by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name.update(
                inspect.getmembers(import_module(module_info.name), _is_job)
            )
    return jobs_by_name


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with default options, or None if it has none.

    The query is stored as ``<job>.sql`` next to the job's module. Tests compare the job against it.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:3] == ["spark", "source", "target"]
