"""Connected components and PageRank using joins and aggregations, with state materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import MAX_BROADCAST_ROWS, size_aware_join, lookup_join
from tillstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ITERATIONS_PER_WRITE = 5


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node in that component) and `component_size`.

    `edges` has columns `node_a` and `node_b`. Direction is ignored, and duplicates and self-loops are allowed.
    """
    non_root_labels = component_labels(edges)
    sizes = non_root_labels.groupBy("component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    labelled = nodes.join(non_root_labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return lookup_join(labelled, sizes, ["component"]).fillna({"component_size": 1})


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by the root (its smallest node).

    Uses the large-star/small-star algorithm of Kiveris et al. (2014), which rewires edges until each points from a
    `high` node directly to its root, `low`. The iteration count is logarithmic in the length of the longest chain,
    the edge count never grows, and the neighbours of a high-degree node are only aggregated with `min`.
    """
    oriented_edges = edges.where("node_a != node_b").select(
        F.greatest("node_a", "node_b").alias("high"),
        F.least("node_a", "node_b").alias("low"),
    )
    edges, changed_count = materialize_with_count(oriented_edges)
    while changed_count:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        changed_count = metrics["moved"]
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum neighbour of its `low` endpoint, if that neighbour is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired_edges = lookup_join(edges, min_neighbours, ["high"], "inner").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return rewired_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning `node`, `neighbours` (degree) and `score`.

    `edges` has one row per unordered pair: `node_a`, `node_b` and a positive `weight`. Scores sum to 1.
    """
    directed = materialize(edges).selectExpr(
        "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)", "weight"
    )
    degrees = directed.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("total")
    )
    # Iterate on numeric IDs instead of node names. Materializing keeps the generated IDs stable.
    nodes, node_count = materialize_with_count(
        degrees.withColumn("id", F.monotonically_increasing_id())
    )
    with_targets = lookup_join(
        directed,
        nodes.selectExpr("node AS neighbour", "id AS target"),
        ["neighbour"],
        "inner",
    )
    links = materialize(
        lookup_join(with_targets, nodes, ["node"], "inner").select(
            "id", "target", "weight"
        )
    )

    uniform_score = 1 / max(node_count, 1)
    # Links are symmetric, so summing a node's incoming weights reproduces its outgoing `total`.
    incoming_score = F.sum(F.col("score") / F.col("total") * F.col("weight"))
    update_exprs = [
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
        F.sum("weight").alias("total"),
    ]

    scores = nodes.select("id", F.lit(uniform_score).alias("score"), "total")
    for iteration in range(1, iterations + 1):
        contributions = size_aware_join(
            links, scores, ["id"], node_count, max_broadcast_nodes
        )
        scores = (
            contributions.groupBy("target")
            .agg(*update_exprs)
            .withColumnRenamed("target", "id")
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "neighbours", "score")
