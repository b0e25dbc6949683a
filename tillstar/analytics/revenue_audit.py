"""Audits for under- and overstated revenue: missing references, price outliers and order status changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.star import money_sum
from tillstar.functions.text import lower_label
from tillstar.operators.joins import lookup_join, filter_matching_rows, with_exists_flag
from tillstar.operators.ranking import exact_percentiles
from tillstar.plans.gold import with_revenue
from tillstar.plans.silver import keyed_rows
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables


def unlinked_revenue(silver: Tables) -> DataFrame:
    """Aggregate lines and revenue by which foreign keys resolve. The totals reconcile with the fact table.

    Four of the five keys are resolved per order. Lines are pre-aggregated by order to avoid skew in the join.
    """
    orders = with_exists_flag(
        silver["orders"], "has_store", silver["stores"], ["store_id"]
    ).select(
        "order_id",
        F.lit(True).alias("has_order"),
        F.isnotnull("order_date").alias("has_date"),
        F.isnotnull("customer_id").alias("has_customer"),
        "has_store",
    )
    _, *order_flags = orders.columns

    def build_line_metrics(has_product: bool) -> Column:
        condition = F.isnotnull("product_id") == has_product
        return F.struct(
            F.lit(has_product).alias("has_product"),
            F.count_if(condition).alias("lines"),
            F.count_if(condition & F.isnull("revenue")).alias("unpriced"),
            F.sum(F.when(condition, F.col("revenue"))).alias("revenue"),
        )

    lines = with_revenue(silver["order_items"])
    order_metrics = lines.groupBy("order_id").agg(
        F.array(build_line_metrics(True), build_line_metrics(False)).alias("figures")
    )
    flagged = order_metrics.join(orders, "order_id", "left").fillna(False, order_flags)
    exploded = flagged.select(*order_flags, F.inline("figures")).where("lines > 0")
    return exploded.groupBy(*order_flags, "has_product").agg(
        F.sum("lines").alias("line_count"),
        F.sum("unpriced").alias("unpriced_lines"),
        money_sum("revenue").alias("revenue"),
    )


def price_outliers(silver: Tables, factor: int = 10, min_lines: int = 5) -> DataFrame:
    """Find lines priced at least `factor` times above or below the product's exact median, e.g. decimal comma errors."""
    priced_lines = silver["order_items"].where(
        "product_id IS NOT NULL AND unit_price > 0"
    )
    lines = materialize(priced_lines.select("item_id", "product_id", "unit_price"))
    histogram = lines.groupBy("product_id", "unit_price").count()
    medians = exact_percentiles(
        histogram, ["product_id"], "unit_price", {"usual_price": 50}
    )
    reference_prices = materialize(medians.where(F.col("value_count") >= min_lines))

    price = F.col("unit_price")
    median_price = F.col("usual_price")
    direction = F.when(price >= median_price * factor, "high").when(
        price * factor <= median_price, "low"
    )
    flagged = lookup_join(lines, reference_prices, ["product_id"], "inner").withColumn(
        "direction", direction
    )
    return flagged.where("direction IS NOT NULL").select(
        "item_id", "product_id", price, median_price, "direction"
    )


def status_revisions(raw_orders: DataFrame, silver: Tables) -> DataFrame:
    """Aggregate the count and revenue of orders redelivered with a new status, by retained and latest status.

    Deduplication keeps the first row of each order, so later cancellations and returns are never loaded.
    """
    order_versions = keyed_rows(raw_orders, "orders").withColumn(
        "status", lower_label("status")
    )
    order_statuses = order_versions.groupBy("order_id").agg(
        F.min_by("status", "row_id").alias("kept_status"),
        F.max_by("status", F.when(F.col("status") != "", F.col("row_id"))).alias(
            "latest_status"
        ),
    )
    revised = materialize(
        order_statuses.where(
            "latest_status IS NOT NULL AND latest_status IS DISTINCT FROM kept_status"
        )
    )
    lines = with_revenue(
        filter_matching_rows(silver["order_items"], revised, "order_id")
    )
    orders_with_revenue = revised.join(
        lines.groupBy("order_id").agg(F.sum("revenue").alias("revenue")),
        "order_id",
        "left",
    )
    return orders_with_revenue.groupBy("kept_status", "latest_status").agg(
        F.count("*").alias("order_count"), money_sum("revenue").alias("revenue")
    )
