"""Jobs that build, validate and write warehouse tables, and return the persisted results."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import totals
from tillstar.plans.incremental import FACT_SALES, ORDERS, IncrementalSales
from tillstar.plans.purge import purge_inactive_customers
from tillstar.plans.refresh import refresh_franchises
from tillstar.plans.warehouse import Layer, OnViolation, Run, Warehouse
from tillstar.queries._layers import plan_silver
from tillstar.schemas import BRONZE
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import (
    read_feeds,
    filter_received_before,
    filter_received_since,
)
from tillstar.sources.scratch import create_scratch_folder
from tillstar.tables import Tables

# Fixed default run times keep the results reproducible for jobs that return audit timestamps.
BRONZE_TIME = datetime(2025, 3, 1, 0, tzinfo=UTC)
SILVER_TIME = datetime(2025, 3, 1, 1, tzinfo=UTC)
GOLD_TIME = datetime(2025, 3, 1, 2, tzinfo=UTC)

# Default cutoff for the initial load of the incremental jobs.
FIRST_LOAD_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def _open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))


def _rebuild_table(layer: Layer, upstream: Tables, name: str) -> DataFrame:
    """Rebuild one table of a layer, recording its audit timestamps and violations, and read it back."""
    snapshot = layer.rebuild(upstream, Run(OnViolation.REPORT), only=[name])
    return snapshot[name].select(*layer.tables[name].columns)


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    return _rebuild_table(
        _open_warehouse(spark, output).silver, read_feeds(spark, data_dir), name
    )


def _rebuild_gold_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    sift: bool = False,
) -> DataFrame:
    return _rebuild_table(
        _open_warehouse(spark, output).gold, plan_silver(spark, data_dir, sift), name
    )


def silver_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the first record of each customer, with a typed registration date and a tidy type."""
    return _rebuild_silver_table(spark, data_dir, output, "customers")


def silver_stores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first record per store, filling a missing region from its title."""
    return _rebuild_silver_table(spark, data_dir, output, "stores")


def silver_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first record per product, with cleaned text and a parsed cost. Cost overflows are flagged."""
    return _rebuild_silver_table(spark, data_dir, output, "products")


def silver_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders, matched to customers by name. Ambiguous names are flagged."""
    return _rebuild_silver_table(spark, data_dir, output, "orders")


def silver_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed order lines, matched to products by title. Ambiguous titles and overflows are flagged."""
    return _rebuild_silver_table(spark, data_dir, output, "order_items")


def gold_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a continuous date dimension spanning the order dates, logging a warning if there are none."""
    return _rebuild_gold_table(spark, data_dir, output, "dim_date")


def gold_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer dimension. Over-length strings are flagged but not truncated."""
    return _rebuild_gold_table(spark, data_dir, output, "dim_customer")


def gold_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product dimension. Over-length strings are flagged but not truncated."""
    return _rebuild_gold_table(spark, data_dir, output, "dim_product")


def gold_dim_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the store dimension. Over-length strings are flagged but not truncated."""
    return _rebuild_gold_table(spark, data_dir, output, "dim_store")


def gold_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sales fact table. Lines with a missing order ID or overflowing measures are flagged."""
    return _rebuild_gold_table(spark, data_dir, output, "fact_sales", sift=True)


def silver_layer_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five silver tables atomically, and reconcile their row counts with the raw feeds."""
    feeds = read_feeds(spark, data_dir)
    layer = _open_warehouse(spark, output).silver
    layer.rebuild(feeds, Run(OnViolation.REPORT))
    return totals.reconcile_silver_rows(feeds, layer).withColumn(
        "table_name", F.expr("'silver_' || table_name")
    )


def gold_layer_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    silver_time: datetime = SILVER_TIME,
    gold_time: datetime = GOLD_TIME,
) -> DataFrame:
    """Publish silver, then the star schema built from it, and return the star schema's control totals.

    `violating_rows` counts foreign key, not-null and overflow violations. Over-length dimension strings are not
    truncated and do not affect reports, so they are flagged in the store but not counted here.
    """
    warehouse = _open_warehouse(spark, output)
    silver = warehouse.silver.rebuild(
        read_feeds(spark, data_dir), Run(OnViolation.REPORT, silver_time)
    )
    warehouse.gold.rebuild(silver, Run(OnViolation.REPORT, gold_time))
    return totals.layer_totals(warehouse.gold).selectExpr(
        "'gold_' || table_name AS table_name",
        "row_count",
        "IF(enforced, violating_rows, 0) AS violating_rows",
        "revenue",
        "cost",
        "margin",
        "stamped_at AS transformed_at",
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all fifteen tables per franchise, stopping each franchise at its first layer that fails validation."""
    deliveries_path = f"{data_dir}/{DELIVERIES.name}.parquet"
    return refresh_franchises(
        spark, deliveries_path, output or create_scratch_folder(spark, "franchises")
    )


def load_row_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all fifteen tables from the feeds, and return the written and flagged row counts per table."""
    warehouse = _open_warehouse(spark, output)
    warehouse.refresh(read_feeds(spark, data_dir), Run(OnViolation.REPORT))
    return totals.warehouse_totals(warehouse).select(
        "layer", "table_name", "row_count", "violating_rows"
    )


def audit_timestamps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the three layers with separate run times, and return each table's audit timestamp."""
    warehouse = _open_warehouse(spark, output)
    upstream = read_feeds(spark, data_dir)
    for layer, run_time in zip(
        warehouse.layers, (BRONZE_TIME, SILVER_TIME, GOLD_TIME), strict=True
    ):
        upstream = layer.rebuild(upstream, Run(OnViolation.REPORT, run_time))
    return totals.warehouse_totals(warehouse).select(
        "layer", "table_name", "stamped_at"
    )


def layer_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bronze order lines, and read the published table back with its declared schema."""
    layer = _open_warehouse(spark, output).bronze
    layer.rebuild(
        read_feeds(spark, data_dir), Run(OnViolation.REPORT), only=["order_items"]
    )
    return layer.read()["order_items"].select("row_id", *BRONZE["order_items"].columns)


def layer_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Write the bronze orders as of `cutoff`, then overwrite them with a full load."""
    feeds = read_feeds(spark, data_dir)
    layer = _open_warehouse(spark, output).bronze
    for source in (filter_received_before(feeds, cutoff), feeds):
        layer.rebuild(source, Run(OnViolation.REPORT), only=["orders"])
    return layer.read()["orders"].select("row_id", *BRONZE["orders"].columns)


def purge_customers_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2022, 1, 1),
) -> DataFrame:
    """Write silver and gold, cascade-delete customers inactive since `cutoff`, and count the remaining rows."""
    warehouse = _open_warehouse(spark, output)
    run = Run(OnViolation.REPORT)
    warehouse.gold.rebuild(
        warehouse.silver.rebuild(read_feeds(spark, data_dir), run), run
    )
    deleted_counts = purge_inactive_customers(warehouse, cutoff)

    name = F.concat_ws("_", "layer", "table_name")
    deleted_rows = F.coalesce(
        *(F.when(name == table, count) for table, count in deleted_counts.items()),
        F.lit(0),
    )
    remaining_totals_df = totals.layer_totals(warehouse.silver, warehouse.gold)
    count_columns = [deleted_rows.cast("bigint").alias("deleted_rows"), "row_count"]
    return remaining_totals_df.select(
        name.alias("table_name"), *count_columns, "revenue"
    )


def _run_initial_and_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    cutoff: datetime,
    *names: str,
) -> IncrementalSales:
    feeds = read_feeds(spark, data_dir)
    selected_feeds = {name: feeds[name] for name in names}
    incremental_sales = IncrementalSales(
        spark, output or create_scratch_folder(spark, "incremental")
    )
    incremental_sales.apply(filter_received_before(selected_feeds, cutoff))
    incremental_sales.apply(filter_received_since(selected_feeds, cutoff))
    return incremental_sales


def merge_silver_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Load orders as of `cutoff`, merge later orders and customers, and return each order with its change type."""
    return _run_initial_and_incremental_loads(
        spark, data_dir, output, cutoff, "customers", "orders"
    ).read(ORDERS)


def upsert_fact_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Load sales facts as of `cutoff`, upsert later rows in one batch, and return each line with its change type."""
    feed_names = ("customers", "products", "orders", "order_items")
    return _run_initial_and_incremental_loads(
        spark, data_dir, output, cutoff, *feed_names
    ).read(FACT_SALES)
