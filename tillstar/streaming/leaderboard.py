"""Maintain a ranking of each region's best-selling products from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.joins import join_on_keys, lookup_join
from tillstar.operators.matching import build_name_index, resolve_matches
from tillstar.operators.ranking import top_ranks
from tillstar.plans import gold, silver
from tillstar.plans.merging import (
    add_to_totals,
    merge,
    define_merge_table,
    signed_changes,
)
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob
from tillstar.tables import Table, Tables

_GROUP_COLUMNS = {"store_region": "string", "product_name": "string"}
_SALE_COLUMNS = {"counted": "boolean", **_GROUP_COLUMNS, "revenue": "decimal(15,2)"}

# Store each line's group and revenue so its contribution can be retracted exactly.
LINES = define_merge_table("lines", {"item_id": "string", **_SALE_COLUMNS})
# The two counts distinguish a zero total from a group with no remaining lines, or no remaining priced lines.
TOTALS = Table(
    "totals",
    {
        **_GROUP_COLUMNS,
        "lines": "bigint",
        "priced_lines": "bigint",
        "revenue": "decimal(25,2)",
    },
    key=tuple(_GROUP_COLUMNS),
)
LEADERBOARD = Table(
    "leaderboard",
    {**_GROUP_COLUMNS, "total_revenue": "decimal(25,2)", "sales_rank": "int"},
)


class LeaderboardStream(StreamJob):
    """Adds each batch's lines to running totals, retracts superseded lines, and recomputes the ranking."""

    tables = (LINES, TOTALS, LEADERBOARD)

    def start(
        self,
        lines: DataFrame,
        lookups: Tables,
        top_n: int = 5,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. The silver stores, products and orders in `lookups` are prepared once, not per batch.

        Lines are enriched only on arrival, so all three tables should be complete before the query starts.
        """
        stores = lookups["stores"].selectExpr("store_id", "region AS store_region")
        store_orders = lookup_join(lookups["orders"], stores, ["store_id"], "inner")
        regions = store_orders.select(
            "order_id", "store_region", F.lit(True).alias("in_store")
        )
        titles = build_name_index(
            lookups["products"], "title", ["title"]
        ).withColumnRenamed("title", "product_name")
        regions, titles = map_concurrently(
            self.store.spark, materialize, [regions, titles]
        )

        def apply_batch(draft: Draft, batch: DataFrame) -> None:
            with_products = resolve_matches(
                gold.with_revenue(silver.prepare_lines(batch)), titles
            )
            # The initial load references nearly all orders, while later batches reference only a few.
            batch_regions = (
                _filter_referenced_orders(batch, regions)
                if draft.rows_written(LINES.name)
                else regions
            )
            enriched = lookup_join(with_products, batch_regions, ["order_id"])
            incoming = enriched.withColumn(
                "counted", F.expr("match_count = 1 AND in_store IS TRUE")
            )
            _update_ranks(
                draft,
                merge(draft, LINES, incoming.select(*LINES.columns, "row_id")),
                top_n,
            )

        return self._run(lines, apply_batch, interval)

    def leaderboard(self) -> DataFrame:
        return self.store.current()[LEADERBOARD.name]


def _filter_referenced_orders(raw_lines: DataFrame, orders: DataFrame) -> DataFrame:
    order_ids = silver.referenced_orders({"order_items": raw_lines}).select("order_id")
    return join_on_keys(orders, *materialize_with_count(order_ids), "left_semi")


def _update_ranks(draft: Draft, changed_lines: DataFrame, top_n: int) -> None:
    sales = signed_changes(changed_lines, list(_SALE_COLUMNS)).where("counted")
    delta_exprs = [
        "sign AS lines",
        "IF(revenue IS NULL, 0, sign) AS priced_lines",
        "sign * revenue AS revenue",
    ]
    add_to_totals(draft, TOTALS, sales.selectExpr(*_GROUP_COLUMNS, *delta_exprs))

    groups = draft[TOTALS.name].where("lines > 0")
    totals = groups.selectExpr(
        *_GROUP_COLUMNS, "IF(priced_lines > 0, revenue, NULL) AS total_revenue"
    )
    draft.replace(
        LEADERBOARD.name,
        top_ranks(totals, ["store_region"], "total_revenue", "sales_rank", top_n),
    )
