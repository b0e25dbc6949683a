"""Record linkage: exact and fuzzy name matching of orders to customers and order lines to products."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import linkage
from tillstar.queries._layers import plan_silver
from tillstar.sources.feeds import read_feeds


def resolve_customer_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers matching each order's name, and the customer ID if the match is unique."""
    return plan_silver(spark, data_dir)["orders"].select(
        "order_id", "match_key", "match_count", "customer_id"
    )


def resolve_product_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching products and the order lines for each order line title."""
    return linkage.title_resolution(plan_silver(spark, data_dir))


def near_match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest product within edit distance 2 for each order line title with no exact match."""
    return linkage.fuzzy_title_matches(plan_silver(spark, data_dir))


def near_match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose name is one edit away from an order name with no exact match."""
    return linkage.fuzzy_customer_matches(plan_silver(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that likely belong to one person, based on a shared ID or a shared name and city."""
    return linkage.identity_clusters(read_feeds(spark, data_dir)["customers"])
