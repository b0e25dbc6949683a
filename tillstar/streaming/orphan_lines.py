"""Alert on order lines whose parent order is missing or arrives after the grace period."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleanse import with_required_key, normalise_nulls
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob, multiplex_feeds, demultiplex_feeds
from tillstar.tables import Table

ARRIVALS = Table(
    "order_arrivals",
    {"order_id": "string", "order_received_at": "timestamp"},
    key=("order_id",),
)
ALERTS = Table(
    "alerts",
    {
        "row_id": "bigint",
        "order_id": "string",
        "alert": "string",
        "order_received_at": "timestamp",
    },
    key=("row_id",),
    audit={"received_at": "timestamp"},
)


class OrphanLineStream(StreamJob):
    """Evaluates each raw line using only `received_at`, so results are independent of processing order.

    A line with no matching order is flagged "never". When the order arrives, the alert becomes "late" or is
    cleared. An order's arrival time can only decrease, so on-time lines stay on time and are not stored.
    """

    tables = (ARRIVALS, ALERTS)

    def start(
        self,
        orders: DataFrame,
        lines: DataFrame,
        grace: timedelta = timedelta(hours=24),
        interval: str | None = None,
    ) -> StreamingQuery:
        return self._run(
            multiplex_feeds(orders, lines),
            partial(_update_alerts, grace=grace),
            interval,
        )

    def alerts(self) -> DataFrame:
        return (
            self.store.current()[ALERTS.name]
            .where("alert IS NOT NULL")
            .select(*ALERTS.columns)
        )


def _with_order_id(raw_df: DataFrame) -> DataFrame:
    return with_required_key(
        normalise_nulls(raw_df, ["order_no"]), "order_id", "order_no"
    )


def _upsert_arrivals(draft: Draft, raw_orders: DataFrame) -> DataFrame:
    """Upsert and return order arrivals that are new or earlier than the stored arrival time."""
    earliest = F.min("received_at").alias("order_received_at")
    incoming = materialize(_with_order_id(raw_orders).groupBy("order_id").agg(earliest))
    existing = draft.touched_by(
        ARRIVALS.name, incoming.select("order_id")
    ).withColumnRenamed("order_received_at", "known")
    updates = incoming.join(existing, "order_id", "left").where(
        "known IS NULL OR order_received_at < known"
    )
    return draft.upsert(ARRIVALS.name, updates, is_new=F.isnull("known"))


def _update_alerts(draft: Draft, batch: DataFrame, grace: timedelta) -> None:
    """Evaluate the batch's lines and re-evaluate open alerts whose order has a new or earlier arrival time."""
    feeds = demultiplex_feeds(batch)
    changed_arrivals = _upsert_arrivals(draft, feeds["orders"])
    line_columns = ["row_id", "order_id", "received_at"]
    open_alerts = draft.touched_by(
        ALERTS.name, changed_arrivals.select("order_id")
    ).where("alert IS NOT NULL")
    new_lines = _with_order_id(feeds["order_items"]).selectExpr(
        *line_columns, "true AS is_new"
    )
    lines = materialize(
        new_lines.unionByName(open_alerts.selectExpr(*line_columns, "false AS is_new"))
    )

    arrivals = draft.touched_by(ARRIVALS.name, lines.select("order_id"))
    delay_us = F.unix_micros("order_received_at") - F.unix_micros("received_at")
    alert = F.when(F.isnull("order_received_at"), "never").when(
        delay_us > grace // timedelta(microseconds=1), "late"
    )
    evaluated = lookup_join(lines, arrivals, ["order_id"]).withColumn("alert", alert)
    draft.upsert(
        ALERTS.name,
        evaluated.where("alert IS NOT NULL OR NOT is_new"),
        is_new=F.col("is_new"),
    )
