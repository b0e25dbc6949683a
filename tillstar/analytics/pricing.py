"""List prices and markdowns, inferred from sales because the catalogue holds only costs.

A product's monthly list price is the mode of its line prices, with ties broken by the highest price. The price
must occur at least `min_lines` times or the month has no list price, so one mistyped line cannot set it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.analytics.star import dated_sales, join_dimension, money_sum
from tillstar.functions.numbers import safe_percent
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables


def price_periods(gold: Tables, min_lines: int = 3) -> DataFrame:
    """Return each product's periods of constant list price, with the `change_percent` from the previous period."""
    monthly_prices = _infer_list_prices(_aggregate_price_points(gold), min_lines)
    # Each window partition has at most one row per month, so high-volume products cause no skew.
    product_window = Window.partitionBy("product_id").orderBy("sale_month")
    lagged_prices = monthly_prices.withColumn(
        "earlier_price", F.lag("list_price").over(product_window)
    )
    prices_with_period = lagged_prices.withColumn(
        "period",
        F.count_if(F.col("list_price") != F.col("earlier_price")).over(product_window),
    )

    periods = prices_with_period.groupBy("product_id", "period", "list_price").agg(
        F.min("sale_month").alias("first_month"),
        F.max("sale_month").alias("last_month"),
        F.min_by("earlier_price", "sale_month").alias("earlier_price"),
    )
    change_percent = safe_percent(
        F.col("list_price") - F.col("earlier_price"), "earlier_price"
    )
    return periods.select(
        "product_id",
        "first_month",
        "last_month",
        "list_price",
        change_percent.alias("change_percent"),
    )


def store_markdowns(gold: Tables, min_lines: int = 3) -> DataFrame:
    """Compute each store's marked-down line count and total markdown, over lines that have a list price."""
    price_points = materialize(_aggregate_price_points(gold, "store_id"))
    points_with_list_price = lookup_join(
        price_points,
        _infer_list_prices(price_points, min_lines),
        ["product_id", "sale_month"],
        "inner",
    )
    store_prices = join_dimension(points_with_list_price, gold, "dim_store")

    markdown = F.greatest(F.col("list_price") - F.col("unit_price"), F.lit(0))
    store_totals = store_prices.groupBy("store_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(markdown > 0, F.col("lines")).otherwise(0)).alias(
            "marked_down_lines"
        ),
        money_sum(F.col("units") * F.col("list_price")).alias("list_revenue"),
        money_sum(F.col("units") * markdown).alias("markdown"),
    )
    return store_totals.withColumn(
        "markdown_percent", safe_percent("markdown", "list_revenue")
    )


def _aggregate_price_points(gold: Tables, *group_columns: str) -> DataFrame:
    """Aggregate `lines` and `units` sold by product, month and price, excluding returns and zero-price lines."""
    sales = dated_sales(gold).where(
        "product_id IS NOT NULL AND unit_price > 0 AND quantity > 0"
    )
    return sales.groupBy(
        "product_id",
        F.trunc("full_date", "month").alias("sale_month"),
        "unit_price",
        *group_columns
    ).agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))


def _infer_list_prices(price_points: DataFrame, min_lines: int) -> DataFrame:
    price_counts = price_points.groupBy("product_id", "sale_month", "unit_price").agg(
        F.sum("lines").alias("lines")
    )
    modal_price = F.max_by("unit_price", F.struct("lines", "unit_price")).alias(
        "list_price"
    )
    return (
        price_counts.where(F.col("lines") >= min_lines)
        .groupBy("product_id", "sale_month")
        .agg(modal_price)
    )
