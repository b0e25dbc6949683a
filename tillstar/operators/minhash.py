"""Find items with similar basket sets using MinHash LSH, then verify the candidates exactly.

Each member is hashed once into one of a fixed number of bins, and each item keeps its minimum hash per bin.
The hundreds of MinHash values in its signature are then sampled from those bins (densified one-permutation
hashing, Shrivastava 2017). Candidate generation therefore scales with the number of items rather than rows.

A basket that contains nearly all items, such as a walk-in customer, puts them into the same bands. These *hot*
bands are skipped during pair generation. An item with a few hot bands is assumed to match on them. Items with many
go through an exact prefix filter, in which that basket sorts last.

Verifying a pair takes one row per basket of its rarer item. There are enough bands to separate pairs near the
threshold from the millions that only share the largest baskets, so only the former are verified.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import (
    size_aware_join,
    lookup_join,
    filter_matching_rows,
    estimate_partition_count,
)
from tillstar.operators.pairs import (
    count_item_frequencies,
    filter_by_items,
    pair_totals,
    with_item_columns,
)
from tillstar.operators.ranking import with_position
from tillstar.sources.scratch import materialize, materialize_with_count

_HOT_BAND_THRESHOLD = 64
_BINS = 2_048
# Each band has two MinHash values. Bands are computed in small groups to keep the aggregate in whole-stage codegen.
_BANDS = 768
_BANDS_PER_GROUP = 16


def find_similar_items(
    members: DataFrame,
    min_similarity: float,
    min_baskets: int = 1,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Return pairs `item_a < item_b` with Jaccard `similarity >= min_similarity` and their `shared` basket count.

    Both values are exact, so there are no false positives. A pair exactly at the threshold is missed with a
    probability of about `false_negative_rate`, and more similar pairs are missed less often.
    """
    min_matches = _required_band_matches(min_similarity, false_negative_rate)
    frequencies = materialize(
        count_item_frequencies(members).where(F.col("baskets") >= min_baskets)
    )
    bands = materialize(_compute_bands(filter_by_items(members, frequencies)))
    band_sizes, shared_band_count = materialize_with_count(
        bands.groupBy("basket").count().where("count > 1")
    )
    shared_bands = materialize(
        size_aware_join(bands, band_sizes, ["basket"], shared_band_count)
    )
    raw_candidates = _find_candidate_pairs(
        members, shared_bands, min_matches, min_similarity
    )

    size_ratio = F.least("baskets_a", "baskets_b") / F.greatest(
        "baskets_a", "baskets_b"
    )
    candidates = materialize(
        with_item_columns(raw_candidates, frequencies).where(
            size_ratio >= min_similarity
        )
    )
    return _measured(candidates, members).where(F.col("similarity") >= min_similarity)


def _compute_bands(members: DataFrame) -> DataFrame:
    """Return members with MinHash bands as baskets. Two items share a band with probability `similarity ** 2`."""
    basket_hash = F.xxhash64("basket")
    bins = members.groupBy("item", F.pmod(basket_hash, F.lit(_BINS)).alias("bin")).agg(
        F.min(F.shiftrightunsigned(basket_hash, 32)).alias("smallest")
    )
    # Partition by item so that each signature is computed in one task and no partial signatures are shuffled.
    by_item = bins.repartition(estimate_partition_count(members), "item")
    grouped = by_item.withColumn(
        "band_group", F.explode(F.sequence(F.lit(1), F.lit(_BANDS // _BANDS_PER_GROUP)))
    )
    seeded = grouped.withColumn("seed", F.xxhash64("bin", "band_group"))

    def minhash_sql(hash_index: int) -> str:
        # The upper 32 bits order the bins randomly, and the lower 32 distinguish baskets within a bin.
        return f"min(xxhash64({hash_index}, seed) ^ smallest)"

    bands_sql = ", ".join(
        f"xxhash64({minhash_sql(2 * band)}, {minhash_sql(2 * band + 1)})"
        for band in range(_BANDS_PER_GROUP)
    )
    signatures = seeded.groupBy("item", "band_group").agg(
        F.expr(f"array({bands_sql})").alias("bands")
    )
    return signatures.selectExpr("explode(bands) AS basket", "item", "1 AS weight")


def _find_candidate_pairs(
    members: DataFrame, bands: DataFrame, needed: int, min_similarity: float
) -> DataFrame:
    """Return a superset of the similar pairs that match on `needed` bands. `bands` must include an item `count`."""
    is_hot = F.col("count") > _HOT_BAND_THRESHOLD
    skipped_counts = materialize(
        bands.where(is_hot).groupBy("item").agg(F.count("*").alias("skipped"))
    )
    hot_items, hot_item_count = materialize_with_count(
        skipped_counts.where(F.col("skipped") > needed // 2).select("item")
    )
    regular_bands = bands.where(~is_hot).drop("count")
    if hot_item_count:
        regular_bands = materialize(
            filter_matching_rows(
                regular_bands,
                lookup_join(regular_bands, hot_items, ["item"], "left_anti"),
                "basket",
            )
        )

    band_matches = pair_totals(regular_bands)
    for side in "ab":
        band_matches = lookup_join(
            band_matches,
            skipped_counts.toDF(f"item_{side}", f"skipped_{side}"),
            [f"item_{side}"],
        )
    assumed_matches = F.least(F.zeroifnull("skipped_a"), F.zeroifnull("skipped_b"))
    candidates = band_matches.where(
        (assumed_matches <= needed // 2)
        & (F.col("baskets") + assumed_matches >= needed)
    ).select("item_a", "item_b")
    if not hot_item_count:
        return candidates
    return candidates.union(
        _sharing_a_prefix(filter_by_items(members, hot_items), min_similarity)
    ).distinct()


def _sharing_a_prefix(members: DataFrame, min_similarity: float) -> DataFrame:
    """Find candidates by prefix filtering, bounding similarity by how many baskets follow the rarest shared one."""
    with_sizes = materialize(
        lookup_join(members, members.groupBy("basket").count(), ["basket"], "inner")
    )
    ranked = with_position(with_sizes, ["item"], ["count", "basket"]).withColumnRenamed(
        "position_total", "size"
    )
    remaining = F.col("size") - F.col("position") + 1
    # Upper bound on the other item's basket count, given the remaining baskets. The 0.5 absorbs rounding error.
    bounded = ranked.withColumn(
        "largest", remaining * (1 + 1 / min_similarity) - F.col("size") + 0.5
    )
    prefix_index = bounded.where("size <= largest").selectExpr(
        "basket", "item AS other", "size AS low", "largest AS high"
    )
    matches = lookup_join(bounded, prefix_index, ["basket"], "inner").where(
        "size BETWEEN low AND high AND low <= largest"
    )
    return matches.where("item != other").selectExpr(
        "least(item, other) AS item_a", "greatest(item, other) AS item_b"
    )


def _measured(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact overlap and Jaccard similarity by probing the rarer item's baskets for the other item."""
    oriented = candidates.selectExpr(
        "*",
        "IF(baskets_a <= baskets_b, item_a, item_b) AS rarer",
        "IF(baskets_a <= baskets_b, item_b, item_a) AS item",
    )
    probes = lookup_join(
        members.selectExpr("item AS rarer", "basket"), oriented, ["rarer"], "inner"
    )
    target_members = filter_by_items(members, oriented.select("item").distinct())
    overlap_counts = (
        probes.join(target_members, ["basket", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
    )
    return overlap_counts.selectExpr(
        "item_a",
        "item_b",
        "count AS shared",
        "count / (baskets_a + baskets_b - count) AS similarity",
    )


def _required_band_matches(similarity: float, false_negative_rate: float) -> int:
    """Return the highest band match threshold that stays within `false_negative_rate` at this similarity."""
    match_prob = similarity**2
    binomial_pmf = (
        math.comb(_BANDS, k) * match_prob**k * (1 - match_prob) ** (_BANDS - k)
        for k in range(_BANDS)
    )
    min_matches = sum(
        cumulative_prob <= false_negative_rate
        for cumulative_prob in accumulate(binomial_pmf)
    )
    if not min_matches:
        raise ValueError(
            f"Pairs of similarity {similarity} would be missed more often than {false_negative_rate}."
        )
    return min_matches
