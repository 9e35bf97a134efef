"""Discovery of built-in queries: functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the job packages' public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _has_query_signature(func)
                ):
                    queries[name] = func
    return queries


def _has_query_signature(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
