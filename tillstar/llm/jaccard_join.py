"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending frequency. Two similar sets must share one of their first few shingles, the *prefix*.
Sets with the same size and prefix form a *group*, which is indexed and filtered as a unit. Only group pairs that pass
the filters are expanded into candidate pairs and verified on their full sets. Shingles unique to one set cannot match,
so only their count affects the prefix, and texts that differ only in a name or a date fall into the same group.

A document's set holds its distinct sequences of `width` words, as 64-bit hashes. Words are split on ASCII whitespace,
and A-Z is lowercased. A text with fewer words yields one shingle. Two documents match if the intersection of their
sets is at least `percent` percent of the union.

For all functions in this module, the threshold is inclusive. Null or blank texts have no shingles and never match.
Texts are never truncated. Every row is a document, even if its ID is null or duplicated, so duplicate rows match each
other. Empty input produces an empty result, and other columns do not affect matching.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.jobs import (
    select_keyed_texts,
    pack_rows,
    row_key,
    stored_result,
    drop_rejected,
)
from tillstar.llm.shingle_sets import shingle_sets
from tillstar.operators.dedup import keep_first_by_rank
from tillstar.operators.graph import component_labels
from tillstar.operators.joins import lookup_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize, materialize_with_count

# Each shingle's groups are joined in tiles of about this many per side, to spread skewed shingles across tasks.
_TILE_SIZE = 256
_TILE_KEY = ["token", "tile_a", "tile_b"]


class SimilarityGraph(NamedTuple):
    """All matches in a corpus. Documents with identical sets match each other and share one node in `pairs`."""

    members: DataFrame
    pairs: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (smallest ID in its cluster) and `component_size`.

    A pair is verified only if its nodes are not yet known to be connected, so the cost of a large cluster of near
    duplicates is linear rather than quadratic. See the module docstring for matching rules and edge cases.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs, id_column, text_column), width, percent
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest ID (nulls last) in each cluster found by `cluster_near_duplicates`.

    Ties on ID are broken by row content, so the result is deterministic.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs, id_column, text_column), width, percent
    ).where("component_size > 1")
    keys = clusters.groupBy(
        "doc_id", "text_hash", (row_key() == F.col("first")).alias("is_first")
    ).count()
    unique_docs = drop_rejected(
        docs, keys.where("NOT is_first OR count > 1"), id_column, text_column
    )

    duplicate_keys, count = materialize_with_count(
        keys.where("is_first AND count > 1").select(row_key())
    )
    if not count:
        return unique_docs
    duplicates = pack_rows(docs, id_column, text_column).join(
        duplicate_keys, "key", "left_semi"
    )
    return unique_docs.union(
        keep_first_by_rank(
            duplicates.withColumn("cells", F.to_json("row")), ["key"], "cells"
        ).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityGraph:
    """Return all matching pairs of distinct sets, when clusters are not enough. Cost grows with the number of matches.

    `members` has one row per document: `doc_id`, `n_shingles`, `representative` (the smallest ID with the same set)
    and `n_links` (the number of other documents it matches). `pairs` has two representatives, `doc_a <= doc_b`, and
    their `similarity`.
    """
    rows = shingle_sets(
        select_keyed_texts(docs, id_column, text_column), width, percent
    )
    sets = _group_shingle_sets(rows, percent)
    postings = _build_postings(
        sets.select("group", "size", "prefix").distinct(), percent
    )
    posting_counts = (
        postings.groupBy("token")
        .count()
        .selectExpr("token", "count AS crowd_a", "count AS crowd_b")
    )
    postings = materialize(lookup_join(postings, posting_counts, ["token"], "inner"))
    groups = (
        _join_postings(postings, postings, F.expr("group_a <= group_b"))
        .select("group_a", "group_b")
        .distinct()
    )
    candidates = _join_both_sides(groups, sets.select("group", "node"), ["group"])
    links = _verified(
        candidates.where("group_a != group_b OR node_a < node_b"), sets, percent
    )

    digest_stats = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    representatives = sets.select("node", "digest").join(digest_stats, "digest")
    links = materialize(_join_both_sides(links, representatives, ["node"]))
    neighbor_counts = links.selectExpr(
        "stack(2, digest_a, n_b, digest_b, n_a) AS (digest, n)"
    )
    neighbor_counts = neighbor_counts.groupBy("digest").agg(
        F.sum("n").alias("partners")
    )
    members = lookup_join(
        rows, digest_stats.join(neighbor_counts, "digest", "left"), ["digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS representative",
        "coalesce(n - 1, 0) + coalesce(partners, 0) AS n_links",
    )
    doc_ids = F.sort_array(F.array("first_a", "first_b"))
    return SimilarityGraph(
        members,
        links.select(
            doc_ids[0].alias("doc_a"), doc_ids[1].alias("doc_b"), "similarity"
        ),
    )


@stored_result
def _compute_clusters(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's key columns, `n_shingles`, `component_size` and the key of its component's `first` row."""
    rows = shingle_sets(texts, width, percent)
    sets = _group_shingle_sets(rows, percent)
    nodes = sets.select(
        "node", "digest", "group", "size", "prefix", F.col("node").alias("component")
    )
    nodes = materialize(
        _merge_components(
            nodes, _verified(_pair_with_representatives(sets, percent), sets, percent)
        )
    )
    cross_links = _verified(_find_cross_component_pairs(nodes, percent), sets, percent)
    nodes = _merge_components(
        nodes,
        cross_links.selectExpr(
            "component_a AS node_a", "component_b AS node_b"
        ).distinct(),
    )

    labelled = materialize(
        _with_component(rows.drop("tokens"), nodes.select("digest", "component"))
    )
    clustered = labelled.where("component IS NOT NULL")
    first_key = F.min(F.struct(F.isnull("doc_id"), row_key()))["key"]
    components = clustered.groupBy("component").agg(
        first_key.alias("first"), F.count("*").alias("component_size")
    )
    singletons = labelled.where("component IS NULL").withColumns(
        {"first": row_key(), "component_size": F.lit(1)}
    )
    return (
        lookup_join(clustered, components, ["component"], "inner")
        .unionByName(singletons)
        .drop("component")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's `component`, falling back to its digest so that exact duplicates still form a cluster.

    Most rows have a null digest. They bypass the join, which would otherwise shuffle them all into one partition.
    """
    joined = lookup_join(rows.where("digest IS NOT NULL"), components, ["digest"])
    joined = joined.withColumn(
        "component", F.coalesce(F.unhex(F.hex("component")), "digest")
    )
    return joined.unionByName(
        rows.where("digest IS NULL"), allowMissingColumns=True
    ).drop("digest")


@stored_result
def _group_shingle_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Return one `node` per distinct set that has a `prefix`, with its `group` and the shingles `shared` with others.

    `typical` is the mean frequency of a set's shingles. Among near duplicates it is highest for the original.
    """
    distinct = rows.dropna(subset="digest").selectExpr(
        "digest", "n_shingles AS size", "tokens"
    )
    distinct = materialize(
        distinct.dropDuplicates(["digest"]).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    tokens = distinct.select("node", F.explode("tokens").alias("token"))
    shared_tokens = lookup_join(
        tokens, tokens.groupBy("token").count().where("count > 1"), ["token"], "inner"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    # Repartition first: each task holds few shingles per set, so map-side aggregation would only add overhead.
    ranked = (
        shared_tokens.repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"), F.sum("count").alias("sum"))
    )

    sets = (
        distinct.drop("tokens")
        .join(ranked, "node")
        .where(F.size("shared") >= _min_overlap(percent))
    )
    sets = sets.withColumn(
        "prefix",
        F.slice(
            "shared", 1, (F.size("shared") - _min_overlap(percent) + 1).cast("int")
        ),
    )
    return sets.withColumns(
        {"group": F.xxhash64("size", "prefix"), "typical": F.expr("sum / size")}
    ).drop("sum")


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles that a set of this `size` must share with any matching set."""
    return F.expr(f"(size * {percent} + 99) DIV 100")


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix `token`, with the `largest` set size that can match if it is the first common token.

    In that case only shingles from the token onward can overlap. The bound is both the length and positional filter.
    """
    exploded = groups.select(
        "*",
        F.size("prefix").alias("length"),
        F.posexplode("prefix").alias("place", "token"),
    )
    remaining = F.col("length") - F.col("place") - 1 + _min_overlap(percent)
    max_size = F.floor(remaining * (100 + percent) / percent) - F.col("size")
    return exploded.withColumn("largest", max_size).drop("prefix", "length", "place")


def _within_size_bounds() -> Column:
    return F.expr("size_a <= largest_b AND size_b <= largest_a")


def _pair_with_representatives(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the representative (highest `typical` score) of its group and of each of its prefix tokens."""
    groups = sets.groupBy("group", "size", "prefix").agg(
        F.max(F.struct("typical", "node")).alias("head")
    )
    groups = materialize(groups)
    postings = _build_postings(groups, percent)
    token_reps = postings.groupBy("token").agg(
        F.max(F.struct("head", "size", "largest")).alias("leader")
    )
    token_reps = _suffix_columns(token_reps.select("token", "leader.*"), "b", ["token"])
    candidates = lookup_join(
        _suffix_columns(postings, "a", ["token"]), token_reps, ["token"], "inner"
    ).where(_within_size_bounds())
    group_reps = (
        candidates.selectExpr("group_a", "head_b.node AS leader")
        .union(groups.select("group", "head.node"))
        .distinct()
    )
    expanded = lookup_join(
        group_reps, sets.selectExpr("group AS group_a", "node"), ["group_a"], "inner"
    )
    pairs = expanded.selectExpr(
        "least(node, leader) AS node_a", "greatest(node, leader) AS node_b"
    )
    return pairs.where("node_a < node_b").distinct()


def _find_cross_component_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs that pass the filters and span two components.

    For each token, groups in its `main` component are paired with groups in other components, never with each other.
    """
    postings = _build_postings(
        nodes.select("group", "component", "size", "prefix").distinct(), percent
    )
    component_counts = postings.groupBy("token", "component").agg(
        F.count("*").alias("share")
    )
    main = F.max(F.struct("share", "component")).alias("main")
    shared_tokens = (
        component_counts.groupBy("token")
        .agg(F.sum("share").alias("count"), main)
        .where("main.share < count")
    )
    posting_counts = shared_tokens.selectExpr(
        "token",
        "main.component AS main",
        "count - main.share AS crowd_a",
        "count AS crowd_b",
    )
    postings = materialize(lookup_join(postings, posting_counts, ["token"], "inner"))

    is_cross_component = F.expr("component_b = main_b OR component_a < component_b")
    candidates = _join_postings(
        postings.where("component != main"), postings, is_cross_component
    )
    groups = candidates.select(
        "group_a", "component_a", "group_b", "component_b"
    ).distinct()
    return _join_both_sides(
        groups, nodes.select("group", "component", "node"), ["group", "component"]
    )


def _join_postings(left: DataFrame, right: DataFrame, wanted: Column) -> DataFrame:
    """Join postings on token, keeping the pairs that satisfy the size bounds and the `wanted` predicate."""
    return (
        _replicate_to_tiles(left, "a", "b")
        .join(_replicate_to_tiles(right, "b", "a"), _TILE_KEY)
        .where(_within_size_bounds() & wanted)
    )


def _replicate_to_tiles(postings: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each posting to one row or column of its token's tile grid, and replicate it to every tile along it.

    `crowd_a` and `crowd_b` are the token's posting counts on each side. Each pair lands in exactly one tile.
    """
    n_buckets, n_other_buckets = (
        F.ceil(F.col(f"crowd_{suffix}") / _TILE_SIZE) for suffix in (side, other_side)
    )
    salted = postings.withColumn(
        f"tile_{side}", F.pmod(F.xxhash64(*postings.columns), n_buckets)
    )
    replicated = salted.withColumn(
        f"tile_{other_side}", F.explode(F.sequence(F.lit(0), n_other_buckets - 1))
    )
    return _suffix_columns(replicated, side, _TILE_KEY).repartition(
        get_shuffle_partitions(postings.sparkSession), *_TILE_KEY
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs that meet the Jaccard threshold, with their `similarity`."""
    candidates = _join_both_sides(
        pairs, sets.select("node", "size", "shared"), ["node"]
    )
    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    total_size = F.col("size_a") + F.col("size_b")
    matches = candidates.where(overlap * (100 + percent) >= total_size * percent)
    return matches.select(
        *pairs.columns, (overlap / (total_size - overlap)).alias("similarity")
    )


def _merge_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same `component` label to all components connected by `links`."""
    labels = component_labels(links).toDF("component", "merged")
    merged = lookup_join(nodes, labels, ["component"])
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _suffix_columns(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def _join_both_sides(
    pairs: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join `lookup` to both sides of each pair, suffixing its column names with `_a` and `_b`."""
    for side in "ab":
        pairs = lookup_join(
            pairs,
            _suffix_columns(lookup, side),
            [f"{name}_{side}" for name in on],
            "inner",
        )
    return pairs
