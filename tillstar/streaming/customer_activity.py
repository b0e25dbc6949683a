"""Maintain each customer's order count, active date range and retention flag from a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans.incremental import CUSTOMERS, ORDERS, upsert_orders
from tillstar.plans.merging import add_to_totals, signed_changes
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob
from tillstar.tables import Table

ORDER_DAYS = Table(
    "order_days",
    {"customer_id": "string", "order_date": "date", "orders": "bigint"},
    key=("customer_id", "order_date"),
)
ACTIVITY = Table(
    "activity",
    {
        "customer_id": "string",
        "order_count": "bigint",
        "first_date": "date",
        "last_date": "date",
        "quarter_count": "bigint",
        "retained": "boolean",
    },
    key=("customer_id",),
)


class CustomerActivityStream(StreamJob):
    """Maintains daily order counts per customer and re-aggregates them for the customers affected by each batch.

    Daily counts allow a superseded order to be retracted, which a stored minimum or maximum would not.
    """

    tables = (CUSTOMERS, ORDERS, ORDER_DAYS, ACTIVITY)

    def start(
        self, orders: DataFrame, raw_customers: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. `raw_customers` is merged with the first batch after each start."""
        pending = {"customers": raw_customers}

        def apply_batch(draft: Draft, batch: DataFrame) -> None:
            _update_activity(draft, upsert_orders(draft, {"orders": batch, **pending}))
            pending.clear()

        return self._run(orders, apply_batch, interval)

    def activity(self) -> DataFrame:
        return self.store.current()[ACTIVITY.name].where("order_count > 0")


def _update_activity(draft: Draft, changed_orders: DataFrame) -> None:
    deltas = signed_changes(changed_orders, ORDER_DAYS.key).withColumnRenamed(
        "sign", "orders"
    )
    changed_days = add_to_totals(
        draft, ORDER_DAYS, deltas.where("customer_id IS NOT NULL")
    )
    daily_counts = draft.touched_by(ORDER_DAYS.name, changed_days.select("customer_id"))

    active_day = F.when(F.col("orders") > 0, F.col("order_date"))
    activity = daily_counts.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.min(active_day).alias("first_date"),
        F.max(active_day).alias("last_date"),
        F.count_distinct(F.trunc(active_day, "quarter")).alias("quarter_count"),
    )
    draft.upsert(
        ACTIVITY.name, activity.withColumn("retained", F.col("quarter_count") > 1)
    )
