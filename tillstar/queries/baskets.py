"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import baskets
from tillstar.queries._layers import plan_gold


def basket_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals of an order line self-join per pair of product keys, without running the self-join."""
    return baskets.co_purchase_counts(plan_gold(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line co-occurrences within orders for each pair of products, by title."""
    return baskets.product_pair_counts(plan_gold(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs making up at least 1 in 5,000 line pairs, with exact counts over candidate products."""
    return baskets.frequent_product_pairs(plan_gold(spark, data_dir)).withColumnRenamed(
        "line_pairs", "count_estimate"
    )


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise association rules for cross-selling, with support, confidence and lift."""
    return baskets.association_rules(plan_gold(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products."""
    return baskets.frequent_itemsets(plan_gold(spark, data_dir, sift=True))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of strong co-purchase links."""
    return baskets.affinity_clusters(plan_gold(spark, data_dir))


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.affinity_rank(plan_gold(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose customer sets largely overlap."""
    return baskets.similar_products(plan_gold(spark, data_dir))
