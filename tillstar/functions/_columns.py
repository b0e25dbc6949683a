"""Decorator that lets a single-column function accept either a Column or a column name."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(
    build: Callable[[Column], Column],
) -> Callable[[Column | str], Column]:
    """Wrap `build` to also accept a column name, caching the resulting expression by name.

    Expressions are immutable and hold no data, so they are safe to cache. Building each node takes several JVM calls.
    """

    @cache
    def build_from_name(name: str) -> Column:
        return build(F.col(name))

    @wraps(build)
    def wrapper(column: Column | str) -> Column:
        return build_from_name(column) if isinstance(column, str) else build(column)

    return wrapper
