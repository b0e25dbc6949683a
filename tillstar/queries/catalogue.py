"""Registry of queries by name, for the CLI and other callers that select a query at run time."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.queries import (
    baskets,
    cleansing,
    customers,
    ingest,
    layers,
    linkage,
    models,
    quality,
    reports,
    sales,
    star,
    streams,
)

_MODULES = (
    reports,
    layers,
    ingest,
    cleansing,
    star,
    quality,
    linkage,
    sales,
    customers,
    baskets,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def stores_tables(name: str) -> bool:
    """Return whether a query accepts an `output` folder to write tables to."""
    return "output" in inspect.signature(QUERIES[name]).parameters
