"""Job discovery. A job is a function ``run_<name>(spark, data_dir, ...)`` that returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from inkledger import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PREFIX = "run_"


def job_name(job: Job) -> str:
    return job.__name__.removeprefix(_JOB_PREFIX)


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in package order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job_name(member): member
        for module in modules
        for name, member in vars(module).items()
        if name.startswith(_JOB_PREFIX)
        and inspect.isfunction(member)
        and member.__module__ == module.__name__
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the reference DuckDB query for the job with its default parameters, or ``None`` if there is none.

    Reference queries favour clarity over performance and serve as the jobs' specification.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job_name(job)}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
