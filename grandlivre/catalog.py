"""Discovery of the jobs and reports that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from grandlivre import plans


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``grandlivre.plans`` that take ``(spark, data_dir)``, by name."""
    reports = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_local = inspect.isfunction(member) and member.__module__ == module.name
            if is_local and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                reports[name] = member
    return reports
