"""Market basket analysis. A basket is the set of products in one order, regardless of order status.

Order lines are matched only to products with a unique title, so titles identify product pairs as reliably
as keys do. The primary product of a pair is the one with the smaller key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators import pairs
from tillstar.operators.graph import connected_components, page_rank
from tillstar.operators.itemsets import frequent_pairs, find_frequent_itemsets
from tillstar.operators.joins import lookup_join
from tillstar.operators.minhash import find_similar_items
from tillstar.operators.packing import packed
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables

_KEY_LENGTH = 36


def co_purchase_counts(gold: Tables) -> DataFrame:
    """Count the shared orders and line pairs for each pair of products purchased together."""
    return pairs.pair_totals(_get_order_baskets(gold)).toDF(
        "primary_id", "secondary_id", "order_count", "line_pairs"
    )


def product_pair_counts(gold: Tables) -> DataFrame:
    """Count line pairs per pair of titles. Two lines of one product and three of another in an order count as six."""
    return _with_product_titles(pairs.pair_totals(_get_order_baskets(gold)), gold)


def top_product_pairs(gold: Tables, top_n: int, scope: Sequence[str] = ()) -> DataFrame:
    """Return the `top_n` rows of `product_pair_counts` by count, including ties, for each warehouse in `scope`."""
    baskets_df = _get_order_baskets(gold, scope)
    if not scope:
        return _with_product_titles(pairs.find_top_pairs(baskets_df, top_n), gold)
    return _with_product_titles(
        pairs.find_top_pairs_by_group(baskets_df, top_n, _extract_warehouse),
        gold,
        scope,
    )


def frequent_product_pairs(gold: Tables, support_denominator: int = 5_000) -> DataFrame:
    """Return exact counts for product pairs that make up at least `1 / support_denominator` of all line pairs."""
    pairs_df = pairs.find_frequent_pairs(_get_order_baskets(gold), support_denominator)
    return pairs_df.selectExpr(
        "item_a AS primary_id", "item_b AS secondary_id", "weight AS line_pairs"
    )


def association_rules(gold: Tables, min_baskets: int = 3) -> DataFrame:
    """Compute association rules in both directions for products that share at least `min_baskets` baskets."""
    baskets_df = _get_order_baskets(gold)
    pairs_df = frequent_pairs(baskets_df, min_baskets)
    rules_df = pairs_df.withColumn(
        "all_baskets", _count_baskets(baskets_df).scalar()
    ).selectExpr(
        "baskets",
        "all_baskets",
        "stack(2, item_a, item_b, baskets_a, baskets_b, item_b, item_a, baskets_b, baskets_a)"
        " AS (antecedent_id, consequent_id, antecedent_baskets, consequent_baskets)",
    )
    return rules_df.selectExpr(
        "antecedent_id",
        "consequent_id",
        "baskets AS basket_count",
        "baskets / all_baskets AS support",
        "baskets / antecedent_baskets AS confidence",
        "baskets / antecedent_baskets * all_baskets / consequent_baskets AS lift",
    )


def frequent_itemsets(
    gold: Tables, min_baskets: int = 4, support_denominator: int = 2_000
) -> DataFrame:
    """Find sets of two or more products in at least `min_baskets` baskets with support >= `1 / support_denominator`."""
    baskets_df = _get_order_baskets(gold)
    (total_baskets,) = _count_baskets(baskets_df).first()
    itemsets_df = find_frequent_itemsets(
        baskets_df, max(min_baskets, math.ceil(total_baskets / support_denominator))
    )
    return itemsets_df.selectExpr(
        "array_join(items, ',') AS product_ids",
        "size(items) AS set_size",
        "baskets AS basket_count",
    )


def affinity_clusters(
    gold: Tables, min_baskets: int = 2, jaccard_denominator: int = 10
) -> DataFrame:
    """Cluster products into connected components of the co-purchase graph.

    Two products are linked if they share at least `min_baskets` baskets and the Jaccard similarity of their
    basket sets is at least `1 / jaccard_denominator`.
    """
    baskets_df = _get_order_baskets(gold)
    pairs_df = frequent_pairs(
        baskets_df, min_baskets, min_share=1 / jaccard_denominator
    )
    similar_df = pairs_df.where(
        F.col("baskets") * jaccard_denominator
        >= F.expr("baskets_a + baskets_b - baskets")
    )
    edges_df = materialize(
        similar_df.selectExpr("item_a AS node_a", "item_b AS node_b")
    )

    degrees_df = (
        edges_df.select(F.explode(F.array("node_a", "node_b")).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes_df = (
        baskets_df.selectExpr("item AS node")
        .distinct()
        .join(degrees_df, "node", "left")
        .fillna({"count": 0})
    )
    return connected_components(nodes_df, edges_df).selectExpr(
        "node AS product_id",
        "component AS group_id",
        "component_size AS group_size",
        "count AS link_count",
    )


def affinity_rank(gold: Tables, iterations: int = 20) -> DataFrame:
    """Compute product PageRank on the co-purchase graph, weighting edges by the number of shared baskets."""
    pair_totals_df = pairs.pair_totals(_get_order_baskets(gold))
    edges_df = pair_totals_df.selectExpr(
        "item_a AS node_a", "item_b AS node_b", "baskets AS weight"
    )
    return page_rank(edges_df, iterations).withColumnRenamed("node", "product_id")


def similar_products(
    gold: Tables, min_similarity: float = 0.2, min_buyers: int = 5
) -> DataFrame:
    """Find similar products by the Jaccard similarity of their buyers. MinHash may occasionally miss a pair."""
    purchases_df = pairs.basket_members(
        gold["fact_sales"], basket=packed("customer_id"), item="product_id"
    )
    similar_df = find_similar_items(purchases_df, min_similarity, min_buyers)
    return similar_df.toDF("primary_id", "secondary_id", "shared_buyers", "similarity")


def _build_scoped_key(key: str, scope: Sequence[str]) -> Column:
    """Prefix a UUID key with `scope` to make it unique across warehouses, preserving sort order within each."""
    return F.concat(*scope, key) if scope else F.col(key)


def _extract_warehouse(scoped_key: str) -> Column:
    return F.left(scoped_key, F.length(scoped_key) - _KEY_LENGTH)


def _get_order_baskets(gold: Tables, scope: Sequence[str] = ()) -> DataFrame:
    basket_key = _build_scoped_key("order_id", scope) if scope else packed("order_id")
    return pairs.basket_members(
        gold["fact_sales"], basket_key, _build_scoped_key("product_id", scope)
    )


def _count_baskets(baskets_df: DataFrame) -> DataFrame:
    return baskets_df.agg(F.count_distinct("basket"))


def _with_product_titles(
    pairs_df: DataFrame, gold: Tables, scope: Sequence[str] = ()
) -> DataFrame:
    titles_df = gold["dim_product"].select(
        _build_scoped_key("product_id", scope), "title", *scope
    )
    pairs_df = lookup_join(
        pairs_df,
        titles_df.toDF("item_a", "primary_product", *scope),
        ["item_a"],
        "inner",
    )
    pairs_df = lookup_join(
        pairs_df,
        titles_df.drop(*scope).toDF("item_b", "secondary_product"),
        ["item_b"],
        "inner",
    )
    return pairs_df.selectExpr(
        *scope,
        "primary_product",
        "secondary_product",
        "weight AS times_purchased_together",
    )
