"""Job discovery. A job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstock import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs.update(
                {
                    name: member
                    for name, member in members.items()
                    if _is_job(name, member)
                }
            )
    return jobs
