"""Model prediction queries. Each call also evaluates its model and logs the metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.behaviour_clusters import behaviour_clusters
from tillstar.models.customer_linkage import link_unresolved_orders
from tillstar.models.demand_forecast import forecast_weekly_lines
from tillstar.models.product_categories import predict_categories
from tillstar.models.recommendations import recommend
from tillstar.models.repeat_purchase import predict_repeat_purchases
from tillstar.queries._layers import plan_gold, plan_silver


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering in the quarter from `cutoff`, with the actual outcome."""
    return predict_repeat_purchases(
        plan_silver(spark, data_dir)["orders"], cutoff
    ).predictions


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend ten new products per customer, ranked using purchase history before `cutoff`."""
    return recommend(plan_gold(spark, data_dir), cutoff).predictions


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return behaviour_clusters(plan_gold(spark, data_dir)).predictions


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every catalogue or order line title, using only the title."""
    return predict_categories(plan_silver(spark, data_dir)).predictions


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 7)
) -> DataFrame:
    """Return forecast and actual order line counts per category for the twelve weeks from `start`."""
    return forecast_weekly_lines(plan_gold(spark, data_dir), start).predictions


def customer_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely customer and match probability for each order with an ambiguous or mistyped name."""
    return link_unresolved_orders(plan_silver(spark, data_dir)).predictions
