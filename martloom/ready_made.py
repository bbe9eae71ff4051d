"""Registry of predefined queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martloom.estimates import queries as estimates
from martloom.history import queries as history
from martloom.model import queries as model
from martloom.model import rules
from martloom.plans import queries as plans
from martloom.quality import queries as quality
from martloom.reports import queries as reports
from martloom.sinks import queries as sinks
from martloom.sources import queries as sources

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        model,
        sources,
        sinks,
        reports,
        quality,
        history,
        estimates,
        rules,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def accepts_parameter(name: str, parameter: str) -> bool:
    """Return whether the query accepts `parameter`. Queries that write tables take `output_dir`."""
    return parameter in inspect.signature(QUERIES[name]).parameters
