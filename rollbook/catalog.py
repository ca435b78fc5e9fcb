"""Discovery of reports and jobs for lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from rollbook import jobs, models, plans, streaming


@cache
def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's public ``(spark, source, ...)`` functions, keyed by name and in module order."""
    registry = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job_function(
                    member, module_info.name
                ):
                    registry[name] = member
    return registry


def _is_job_function(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
