"""Discover built-in jobs: public functions whose first two parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow import learning, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def get_builtin_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
