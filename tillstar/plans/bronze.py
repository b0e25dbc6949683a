"""The bronze layer: source rows as untrimmed strings, with normalised nulls, load order and a load timestamp."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleanse import normalise_nulls
from tillstar.schemas import BRONZE
from tillstar.tables import LazyTables, Tables


def plan(
    source: Tables, run_time: datetime | None = None, scope: Sequence[str] = ()
) -> LazyTables:
    """Define the five bronze tables from CSV exports, deliveries or feeds, keeping duplicates and null-key rows."""
    loaded_at = F.lit(run_time or datetime.now(UTC))

    def load_table(name: str) -> DataFrame:
        table = BRONZE[name].within(scope)
        return table.conform(
            normalise_nulls(source[name], table.columns).withColumn(
                "loaded_at", loaded_at
            )
        )

    return LazyTables(
        {name: partial(load_table, name) for name in BRONZE}, unique_keys=True
    )
