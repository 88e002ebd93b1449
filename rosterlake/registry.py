"""Registry of the queries in all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history import queries as history
from rosterlake.ingest import queries as ingest
from rosterlake.marts import queries as marts
from rosterlake.plans import queries as plans
from rosterlake.quality import queries as quality
from rosterlake.streaming import queries as streaming
from rosterlake.workforce import queries as workforce

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the ``queries`` modules that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (plans, ingest, marts, history, quality, workforce, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
