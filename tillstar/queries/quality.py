"""Feed profiling, and data quality checks that return the invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import feed_health, integrity, revenue_audit
from tillstar.queries._layers import plan_gold, plan_layers, plan_silver
from tillstar.schemas import GOLD
from tillstar.sources.feeds import read_feeds
from tillstar.sources.scratch import materialize


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column in the feeds: missing and padded values, lengths and approximate distinct count."""
    return feed_health.column_profile(read_feeds(spark, data_dir))


def clean_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each spelling variant of the feeds' titles and labels, with its cleaned value and frequency."""
    return feed_health.label_variants(read_feeds(spark, data_dir))


def unreadable_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patterns of unparseable dates, amounts and quantities, with a count and an example of each."""
    return feed_health.unparseable_patterns(read_feeds(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows dropped during key extraction and deduplication, with the row retained instead."""
    return feed_health.discarded_rows(read_feeds(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and lines whose primary key would be duplicated by a name or title matching multiple parents."""
    return integrity.ambiguous_links(plan_silver(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver and gold rows with orphaned foreign keys."""
    silver, gold = plan_layers(spark, data_dir, "orders", "order_items")
    gold.pin(
        "fact_sales",
        materialize(gold["fact_sales"].select("item_id", *GOLD["fact_sales"].links)),
    )
    return integrity.orphaned_foreign_keys(silver, gold)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null in a required column, along with their raw source rows."""
    return integrity.missing_required_values(plan_gold(spark, data_dir))


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their declared length and numbers that overflow their column type."""
    return integrity.values_out_of_bounds(
        read_feeds(spark, data_dir), plan_silver(spark, data_dir)
    )


def unlinked_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lines and revenue excluded from reports, by combination of unresolved foreign keys."""
    return revenue_audit.unlinked_revenue(plan_silver(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced at least ten times, or at most a tenth of, their product's median price."""
    return revenue_audit.price_outliers(plan_silver(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between sale and order arrival for each store."""
    return feed_health.arrival_lags(read_feeds(spark, data_dir)["orders"])


def store_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store sent no orders although its usual share predicts five or more."""
    return feed_health.order_gaps(plan_silver(spark, data_dir))


def order_status_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by old and new status, where a dropped duplicate would have changed the status."""
    return revenue_audit.status_revisions(
        read_feeds(spark, data_dir)["orders"], plan_silver(spark, data_dir)
    )
