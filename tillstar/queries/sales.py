"""Revenue by product, store, region and time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import pricing, sales, trends
from tillstar.plans import gold, silver
from tillstar.queries._layers import plan_gold, plan_layers
from tillstar.sources.feeds import read_feeds, filter_received_before


def revenue_by_region_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact revenue by store region and product title."""
    return sales.regional_product_revenue(plan_gold(spark, data_dir))


def dense_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue and dense rank within each region."""
    return sales.regional_product_ranks(plan_gold(spark, data_dir))


def margin_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units, revenue, cost and margin by product category."""
    return sales.category_margins(plan_gold(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order lines, orders, buyers and revenue by region, store and year, with subtotals and a grand total."""
    return sales.revenue_rollup(plan_gold(spark, data_dir))


def approx_buyers_by_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct buyer count per region by quarter, by year and overall."""
    return sales.approx_distinct_buyers(plan_gold(spark, data_dir))


def daily_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by region, with rolling seven-day and year-to-date totals."""
    return trends.daily_region_trend(plan_gold(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly year-over-year growth by region, for stores with sales in both periods."""
    return trends.like_for_like_growth(plan_gold(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year revenue change into volume, price, new products and lost products."""
    return trends.revenue_bridge(plan_gold(spark, data_dir))


def list_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as ranges of months that share the same most common price."""
    return pricing.price_periods(plan_gold(spark, data_dir))


def store_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order lines sold below the month's list price, and the resulting lost revenue, by store."""
    return pricing.store_markdowns(plan_gold(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative share of store revenue."""
    return sales.abc_classes(plan_gold(spark, data_dir))


def cancelled_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's cancellation rate and how much reported revenue comes from cancelled orders."""
    return sales.cancellation_rates(*plan_layers(spark, data_dir))


def refresh_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    books_closed: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the months before `books_closed` that were restated by late-arriving rows, by region."""
    feeds = read_feeds(spark, data_dir)
    before, after = (
        gold.plan(silver.plan(source))
        for source in (filter_received_before(feeds, books_closed), feeds)
    )
    return trends.restated_months(before, after, books_closed.date())
