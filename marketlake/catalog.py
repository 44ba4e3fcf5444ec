"""Registry of queries by name, built from the public functions of each `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import queries as analyses
from marketlake.models import queries as models
from marketlake.plans import queries as loads
from marketlake.quality import queries as checks
from marketlake.reports import queries as reports
from marketlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

MODULES = {
    "Reports": reports,
    "Analyses": analyses,
    "Models": models,
    "Data quality": checks,
    "Trial loads": loads,
    "Trial streams": streams,
}


def get_queries_in_group(group: str) -> dict[str, Query]:
    module = MODULES[group]
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = {
    name: query
    for group in MODULES
    for name, query in get_queries_in_group(group).items()
}
