"""Queries for each transformation from silver to the star schema, plus a denormalised sales view."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics.star import denormalized_sales
from tillstar.functions import dates
from tillstar.operators import calendar
from tillstar.plans import gold
from tillstar.queries._layers import plan_gold, plan_silver


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date and its integer yyyymmdd join key to the date dimension."""
    orders = plan_silver(spark, data_dir)["orders"]
    return orders.select(
        "order_id", "order_date", dates.date_key("order_date").alias("date_key")
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month, ISO week, day of week and day of month of each order."""
    orders = plan_silver(spark, data_dir)["orders"]
    return calendar.with_calendar(orders.select("order_id", "order_date"), "order_date")


def build_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date spine from each store's first order to its last, for gap-filling time series."""
    return calendar.date_spine(
        plan_silver(spark, data_dir)["orders"], "order_date", ["store_id"]
    )


def enrich_items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its order's date, customer and store keys, or nulls if no order matches."""
    silver = plan_silver(spark, data_dir)
    lines = gold.with_order_keys(silver["order_items"], silver["orders"])
    return lines.select("item_id", "order_id", "date_key", "customer_id", "store_id")


def enrich_items_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the unit cost from the product catalogue."""
    silver = plan_silver(spark, data_dir)
    return gold.with_unit_cost(silver["order_items"], silver["products"]).select(
        "item_id", "product_id", "unit_cost"
    )


def compute_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's exact revenue, cost and margin, along with their input columns."""
    silver = plan_silver(spark, data_dir)
    lines = gold.with_measures(
        gold.with_unit_cost(silver["order_items"], silver["products"])
    )
    return lines.select(
        "item_id", "quantity", "unit_price", "unit_cost", "revenue", "cost", "margin"
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalised row per sales line that matches all four dimensions."""
    return denormalized_sales(plan_gold(spark, data_dir))
