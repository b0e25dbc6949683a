"""Incremental updates of stored orders and sales from batches of raw rows.

Late-arriving data can change existing rows. A row with a smaller `row_id` replaces the stored row for its key, a
customer or product changes how stored names are matched, and an order supplies the foreign keys of stored lines.
Each merge therefore finds the stored rows affected by the batch, recomputes them together with the new rows,
and writes only those that changed. The result matches a full rebuild regardless of batch order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import match_key
from tillstar.operators.matching import build_key_index, resolve_matches
from tillstar.operators.packing import pack_keys, unpack_keys
from tillstar.plans import gold, silver
from tillstar.plans.merging import Lookup, merge, define_merge_table, signed_changes
from tillstar.schemas import BRONZE, GOLD, SILVER
from tillstar.session import scale_shuffle_partitions, run_concurrently
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.store import Draft, Snapshot, Store
from tillstar.tables import LazyTables, Table, Tables

CUSTOMERS = define_merge_table(
    "customers", SILVER["customers"].columns, match_key="string"
)
STORES = define_merge_table("stores", SILVER["stores"].columns)
PRODUCTS = define_merge_table(
    "products", SILVER["products"].columns, match_key="string"
)
ORDERS = define_merge_table("orders", SILVER["orders"].columns, match_key="string")
FACT_SALES = define_merge_table(
    "fact_sales", GOLD["fact_sales"].columns, match_key="string"
)

SALES_TABLES = (CUSTOMERS, STORES, PRODUCTS, ORDERS, FACT_SALES)


class IncrementalSales:
    """Stored orders and sales facts, updated from batches of raw rows. Each batch is published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, SALES_TABLES)

    def apply(self, batch: Tables) -> Snapshot:
        """Merge a batch of raw rows, keyed by bronze table name. Applying a batch is idempotent."""
        draft = self.store.draft()
        with scratch_scope():
            if set(batch) <= {"customers", "orders"} and not draft.rows_written(
                FACT_SALES.name
            ):
                upsert_orders(draft, batch)
            else:
                upsert_sales(draft, batch)
        return draft.publish()

    def read(self, table: Table) -> DataFrame:
        """Read a stored table with the `merge_action` of the latest batch: "inserted", "updated" or "unchanged"."""
        snapshot = self.store.published()
        action_expr = f"IF(merged_in = {snapshot.version}, merge_action, 'unchanged') AS merge_action"
        return snapshot[table.name].selectExpr(*table.columns, action_expr)

    def star(self) -> Tables:
        """Return the current snapshot as a gold layer for reports and analyses."""
        return as_star(self.store.published())


def as_star(snapshot: Snapshot) -> LazyTables:
    """Expose a snapshot of `SALES_TABLES` as the five gold tables, without audit columns."""
    builders = {
        "dim_date": lambda: gold.calendar(snapshot[ORDERS.name]),
        "dim_customer": lambda: snapshot[CUSTOMERS.name],
        "dim_product": lambda: snapshot[PRODUCTS.name],
        "dim_store": lambda: snapshot[STORES.name],
        "fact_sales": lambda: snapshot[FACT_SALES.name],
    }

    def cast_to_schema(name: str) -> DataFrame:
        return builders[name]().select(
            *(F.col(column).cast(dtype) for column, dtype in GOLD[name].columns.items())
        )

    return LazyTables({name: partial(cast_to_schema, name) for name in GOLD})


def upsert_orders(draft: Draft, batch: Tables) -> DataFrame:
    """Upsert a batch's `orders` and `customers`, both optional, and return the changed orders."""

    def link_customers(orders: DataFrame, lookup: Lookup) -> DataFrame:
        index = build_key_index(
            pack_keys(lookup(CUSTOMERS.name, "match_key")), ["customer_id"]
        )
        return unpack_keys(resolve_matches(pack_keys(orders), index))

    raw_orders = _get_feed_or_empty(draft, batch, "orders")
    source_df = silver.prepare_orders(
        raw_orders, sift=True, keep_repeats=draft.rows_written(ORDERS.name) > 0
    )
    return merge(
        draft, ORDERS, source_df, link_customers, stale=_upsert_customers(draft, batch)
    )


def upsert_sales(draft: Draft, batch: Tables) -> DataFrame:
    """Upsert any of the five feeds present in the batch and return the changed fact rows."""

    def build_fact_rows(lines: DataFrame, lookup: Lookup) -> DataFrame:
        products = lookup(PRODUCTS.name, "match_key").withColumnRenamed(
            "cost", "unit_cost"
        )
        index = build_key_index(products, ["product_id", "unit_cost"])
        return gold.with_measures(
            gold.with_order_keys(
                resolve_matches(lines, index), lookup(ORDERS.name, "order_id")
            )
        )

    if "stores" in batch:
        merge(
            draft,
            STORES,
            silver.stores(batch["stores"]).select(*STORES.columns, "row_id"),
        )
    stale_titles, changed_orders = run_concurrently(
        draft.store.spark,
        lambda: _upsert_products(draft, batch),
        lambda: upsert_orders(draft, batch),
    )
    raw_lines = _get_feed_or_empty(draft, batch, "order_items")
    lines = silver.prepare_lines(
        raw_lines, sift=True, keep_repeats=draft.rows_written(FACT_SALES.name) > 0
    )
    source_df = lines.select(
        "item_id", "row_id", "order_id", "match_key", "quantity", "unit_price"
    )
    with scale_shuffle_partitions(raw_lines.sparkSession, raw_lines.count()):
        return merge(
            draft,
            FACT_SALES,
            source_df,
            build_fact_rows,
            stale=[*stale_titles, changed_orders.select("order_id")],
        )


def _upsert_customers(draft: Draft, batch: Tables) -> list[DataFrame]:
    """Upsert the batch's customers, if any, and return the match keys of names whose matches changed."""
    if "customers" not in batch:
        return []
    customers = silver.customers(batch["customers"]).withColumn(
        "match_key", match_key("name")
    )
    return [_get_changed_match_keys(merge(draft, CUSTOMERS, customers))]


def _upsert_products(draft: Draft, batch: Tables) -> list[DataFrame]:
    """Upsert the batch's products, if any, and return the match keys of titles whose matches or costs changed."""
    if "products" not in batch:
        return []
    products = silver.products(batch["products"]).withColumn(
        "match_key", match_key("title")
    )
    return [
        _get_changed_match_keys(
            merge(
                draft,
                PRODUCTS,
                products.select(*PRODUCTS.columns, "match_key", "row_id"),
            )
        )
    ]


def _get_changed_match_keys(changed_parents: DataFrame) -> DataFrame:
    return signed_changes(changed_parents, ["match_key"]).select("match_key")


def _get_feed_or_empty(draft: Draft, batch: Tables, name: str) -> DataFrame:
    return batch[name] if name in batch else BRONZE[name].empty(draft.store.spark)
