"""Maintain the sales fact table from streams of orders and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans import incremental
from tillstar.plans.incremental import FACT_SALES, SALES_TABLES
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob, multiplex_feeds, demultiplex_feeds
from tillstar.tables import Tables


class SalesFactStream(StreamJob):
    """Writes each line on arrival and updates it when its order or an earlier duplicate arrives later.

    A stream-stream join cannot do this: without a watermark it never emits a line with no matching order, and
    it cannot retract a row superseded by a late-arriving duplicate.
    """

    tables = SALES_TABLES

    def start(
        self,
        orders: DataFrame,
        lines: DataFrame,
        dimensions: Tables,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, merging the raw customers, stores and products in `dimensions` with its first batch."""
        pending = {
            name: dimensions[name]
            for name in ("customers", "stores", "products")
            if name in dimensions
        }

        def apply_batch(draft: Draft, batch: DataFrame) -> None:
            incremental.upsert_sales(draft, {**demultiplex_feeds(batch), **pending})
            pending.clear()

        return self._run(multiplex_feeds(orders, lines), apply_batch, interval)

    def fact_sales(self) -> DataFrame:
        return self.store.current()[FACT_SALES.name].select(*FACT_SALES.columns)

    def star(self) -> Tables:
        """Return the latest snapshot as a gold-layer star schema for reporting and analysis."""
        return incremental.as_star(self.store.current())
