"""Record linkage diagnostics: name match quality and the links that exact matching misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import match_key
from tillstar.operators.edit_distance import edit_distance_join
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.matching import build_name_index, resolve_matches
from tillstar.plans.silver import keyed_rows
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables


def title_resolution(silver: Tables) -> DataFrame:
    """Return the line count, spelling count and catalogue matches for each match key in the order lines."""
    index = build_name_index(silver["products"], "title", ["product_id"])
    resolved = resolve_matches(
        _aggregate_by_match_key(silver["order_items"], "product_title"), index
    )
    return resolved.selectExpr(
        "match_key", "uses AS line_count", "spellings", "match_count", "product_id"
    )


def fuzzy_title_matches(silver: Tables, max_edits: int = 2) -> DataFrame:
    """Return each unmatched line title with the closest product within `max_edits`, if any."""
    catalogue = _build_match_key_lookup(silver["products"], "title", "product_id")
    unmatched = _find_unmatched_keys(silver["order_items"], "product_title", catalogue)
    titles = catalogue.groupBy(F.col("match_key").alias("other")).agg(
        F.min("product_id").alias("product_id")
    )

    fuzzy_matches = edit_distance_join(
        unmatched.select("match_key"), titles.select("other"), max_edits
    )
    candidates = lookup_join(
        fuzzy_matches, titles, ["other"], "inner"
    ).withColumnRenamed("text", "match_key")
    best_matches = candidates.groupBy("match_key").agg(
        F.min(F.struct("distance", "product_id")).alias("best")
    )
    return unmatched.join(best_matches, "match_key", "left").selectExpr(
        "match_key", "uses AS line_count", "best.product_id", "best.distance"
    )


def fuzzy_customer_matches(silver: Tables, max_edits: int = 1) -> DataFrame:
    """For each unmatched name on an order, return all customers whose name is within `max_edits`."""
    customer_lookup = _build_match_key_lookup(
        silver["customers"], "name", "customer_id"
    )
    unmatched = _find_unmatched_keys(silver["orders"], "customer_name", customer_lookup)
    # Compare each distinct name once, regardless of how many customers share it.
    customer_names = customer_lookup.withColumnRenamed("match_key", "text")
    name_counts = customer_names.groupBy("text").count()
    fuzzy_matches = materialize(
        edit_distance_join(
            name_counts.select("text"), unmatched.select("match_key"), max_edits
        )
    )
    fuzzy_matches = fuzzy_matches.withColumnRenamed("other", "match_key")

    candidate_counts = (
        lookup_join(fuzzy_matches, name_counts, ["text"], "inner")
        .groupBy("match_key")
        .agg(F.sum("count").alias("candidates"))
    )
    matches_with_counts = lookup_join(
        fuzzy_matches,
        candidate_counts.join(unmatched, "match_key"),
        ["match_key"],
        "inner",
    )
    return lookup_join(
        customer_names, matches_with_counts, ["text"], "inner"
    ).selectExpr("match_key", "customer_id", "uses AS order_count", "candidates")


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer IDs into likely identities, using connected components over matching name and city.

    Duplicate records are included, since an ID whose name or city changed is what connects two groups. Each ID
    is linked to the smallest ID with the same name and city, so the edge count stays linear for common names.
    """
    records = keyed_rows(raw_customers, "customers").select(
        F.col("customer_id").alias("node_a"),
        match_key("name").alias("name"),
        match_key("city").alias("city"),
    )
    records = materialize(records)
    complete_records = records.where("name != '' AND city != ''")
    match_groups = complete_records.groupBy("name", "city").agg(
        F.min("node_a").alias("node_b"), F.count("*").alias("records")
    )
    edges = lookup_join(
        complete_records, match_groups.where("records > 1"), ["name", "city"], "inner"
    )
    clusters = connected_components(
        records.selectExpr("node_a AS node").distinct(), edges
    )
    return clusters.selectExpr(
        "node AS customer_id",
        "component AS cluster_id",
        "component_size AS cluster_size",
    )


def _aggregate_by_match_key(df: DataFrame, name_column: str) -> DataFrame:
    """Count the rows and distinct spellings for each match key of `name_column`."""
    name_counts = df.groupBy(name_column).count()
    return name_counts.groupBy(match_key(name_column).alias("match_key")).agg(
        F.sum("count").alias("uses"), F.count(name_column).alias("spellings")
    )


def _build_match_key_lookup(
    parents: DataFrame, name_column: str, key_column: str
) -> DataFrame:
    return materialize(
        parents.select(match_key(name_column).alias("match_key"), key_column)
    ).where("match_key != ''")


def _find_unmatched_keys(
    df: DataFrame, name_column: str, lookup: DataFrame
) -> DataFrame:
    unmatched = _aggregate_by_match_key(df, name_column).join(
        lookup.select("match_key").distinct(), "match_key", "left_anti"
    )
    return materialize(unmatched).where("match_key != ''")
