"""Job discovery and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from shoptrail import plans, streaming

Job = Callable[..., DataFrame]

_HELPER_MODULES = ("shoptrail.plans.inputs", "shoptrail.streaming.inputs")


def discover_jobs() -> dict[str, Job]:
    """Find all public functions taking ``(spark, data_dir)`` in the batch and streaming packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name in _HELPER_MODULES:
                continue
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def discover_queries() -> dict[str, Job]:
    """Find the jobs that return a DataFrame."""
    return {
        name: job
        for name, job in discover_jobs().items()
        if job.__annotations__["return"] != "None"
    }


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference SQL for the job's default output, or None if it has none.

    The query is stored next to the job as ``<name>.sql``. It reads the raw tables and may use the
    views in ``plans/input_views.sql``. Tests validate each job's output against it.
    """
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return (
        inline_input_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def inline_input_views(sql: str) -> str:
    """Prepend the shared input view definitions to make a DuckDB query self-contained."""
    views = (resources.files(plans) / "input_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{sql}\n)"
