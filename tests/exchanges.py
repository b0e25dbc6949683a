"""Helpers for inspecting shuffle and broadcast exchanges in a job's physical plans, including intermediate writes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: dict[str, str]
    plan: str


def capture_exchanges(job: Callable[[], DataFrame]) -> list[Exchange]:
    """Run a job and return the exchanges in its initial plans, before AQE applies runtime statistics."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(job()._jdf.queryExecution().executedPlan())
    return [exchange for plan in plans for exchange in _iter_exchanges(plan)]


def get_shuffled_types(job: Callable[[], DataFrame], *column_names: str) -> set[str]:
    """Return the data types of the given columns across the job's shuffle exchanges."""
    shuffle_schemas = [
        exchange.columns
        for exchange in capture_exchanges(job)
        if not exchange.is_broadcast
    ]
    return {
        columns[name]
        for columns in shuffle_schemas
        for name in column_names
        if name in columns
    }


def _iter_exchanges(node) -> Iterator[Exchange]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_exchanges(node.initialPlan())
    if name in ("Exchange", "BroadcastExchange"):
        columns = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        yield Exchange(name == "BroadcastExchange", columns, node.toString())
    children = node.children()
    for i in range(children.size()):
        yield from _iter_exchanges(children.apply(i))
