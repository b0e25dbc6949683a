"""Tests for pair counts, frequent itemsets and similarity against brute force, with one basket containing all items."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tillstar.operators import minhash, pairs
from tillstar.operators.itemsets import (
    LARGE_BASKET_ITEMS,
    frequent_pairs,
    find_frequent_itemsets,
)
from tillstar.operators.minhash import find_similar_items


def create_basket_members_df(spark, lines):
    return pairs.basket_members(
        create_df(spark, lines, "receipt int, article string"), "receipt", "article"
    )


def count_basket_items(lines) -> list[Counter]:
    baskets = defaultdict(Counter)
    for basket, item in lines:
        if basket is not None and item is not None:
            baskets[basket][item] += 1
    return list(baskets.values())


def line_pairs(lines) -> Counter:
    weights = Counter()
    for basket in count_basket_items(lines):
        for item_a, item_b in combinations(sorted(basket), 2):
            weights[item_a, item_b] += basket[item_a] * basket[item_b]
    return weights


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(6)
    items = [f"i{index}" for index in range(70)]
    regular_lines = [
        (rng.randrange(1, 400), rng.choices(items, range(70, 0, -1))[0])
        for _ in range(1_600)
    ]
    return [
        *regular_lines,
        *((0, rng.choice(items)) for _ in range(800)),
        (None, "i1"),
        (None, "i2"),
        (3, None),
    ]


@pytest.mark.parametrize("block_items", [1, 9, 200])
def test_pair_totals_are_independent_of_block_size(spark, lines, block_items):
    pair_support = Counter(
        pair
        for basket in count_basket_items(lines)
        for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, pair_support[pair], weight)
        for pair, weight in line_pairs(lines).items()
    )
    assert (
        sorted(
            collect_tuples(
                pairs.pair_totals(create_basket_members_df(spark, lines), block_items)
            )
        )
        == expected
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    pairs_df = pairs.generate_cooccurrences(
        create_basket_members_df(spark, [(0, str(item)) for item in range(1_000)]),
        block_items=50,
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 1_000 * 999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "count, shortlist", [(10, 2), (10, 6), (10, 100), (1, 40), (5_000, 40)]
)
def test_top_pairs_are_exact_for_any_shortlist_size(spark, lines, count, shortlist):
    weights = line_pairs(lines)
    min_weight = weights.most_common(count)[-1][1]
    actual = collect_tuples(
        pairs.find_top_pairs(
            create_basket_members_df(spark, lines), count, shortlist
        ).drop("baskets")
    )
    assert sorted(actual) == sorted(
        (*pair, weight) for pair, weight in weights.items() if weight >= min_weight
    )


def test_top_pair_can_consist_of_infrequent_items(spark):
    single_item_lines = [(basket, f"popular{basket % 5}") for basket in range(100)]
    paired_lines = [(100 + basket, item) for basket in range(3) for item in "xy"]
    assert collect_tuples(
        pairs.find_top_pairs(
            create_basket_members_df(spark, single_item_lines + paired_lines),
            1,
            shortlist=3,
        )
    ) == [("x", "y", 3, 3)]


def first_letter(item: str):
    return F.substring(item, 1, 1)


@pytest.mark.parametrize("shortlist", [2, 8])
def test_top_pairs_are_ranked_per_group(spark, lines, shortlist):
    low_volume_lines = [(-1, "qa"), (-1, "qb"), (-1, "qc"), (-2, "qa"), (-2, "qb")]
    expected = []
    for weights in map(line_pairs, (lines, low_volume_lines)):
        expected += [
            (*pair, weight)
            for pair, weight in weights.items()
            if weight >= weights.most_common(10)[-1][1]
        ]
    result_df = pairs.find_top_pairs_by_group(
        create_basket_members_df(spark, [*lines, *low_volume_lines, (-3, "z")]),
        10,
        first_letter,
        shortlist,
    )
    assert sorted(collect_tuples(result_df.drop("baskets"))) == sorted(expected)


def test_top_pairs_by_group_prunes_infrequent_items_in_large_basket(spark, monkeypatch):
    input_counts = []
    original_pair_totals = pairs.pair_totals
    monkeypatch.setattr(
        pairs,
        "pair_totals",
        lambda df: input_counts.append(df.count()) or original_pair_totals(df),
    )
    large_basket_lines = [(0, f"a{index}") for index in range(3_000)]
    regular_lines = [(basket, item) for basket in (1, 2) for item in ("a1", "a2")]
    result_df = pairs.find_top_pairs_by_group(
        create_basket_members_df(
            spark, [*large_basket_lines, *regular_lines, (3, "b1"), (3, "b2")]
        ),
        1,
        first_letter,
    )
    assert sorted(collect_tuples(result_df)) == [("a1", "a2", 3, 3), ("b1", "b2", 1, 1)]
    assert input_counts == [8]


@pytest.mark.parametrize("one_in", [1_500, 10**9])
def test_find_frequent_pairs_matches_brute_force(spark, lines, one_in):
    weights = line_pairs(lines)
    expected = sorted(
        (*pair, weight)
        for pair, weight in weights.items()
        if weight * one_in >= weights.total()
    )
    assert (
        sorted(
            collect_tuples(
                pairs.find_frequent_pairs(
                    create_basket_members_df(spark, lines), one_in
                ).drop("baskets")
            )
        )
        == expected
        != []
    )


@pytest.mark.parametrize(
    "min_baskets, giant_items",
    [(3, LARGE_BASKET_ITEMS), (3, 20), (3, 0), (1, 0), (7, 6)],
)
def test_frequent_pairs_are_independent_of_large_basket_threshold(
    spark, lines, min_baskets, giant_items
):
    item_support = Counter(
        item for basket in count_basket_items(lines) for item in basket
    )
    pair_support = Counter(
        pair
        for basket in count_basket_items(lines)
        for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*pair, count, *map(item_support.get, pair))
        for pair, count in pair_support.items()
        if count >= min_baskets
    ]
    assert (
        sorted(
            collect_tuples(
                frequent_pairs(
                    create_basket_members_df(spark, lines), min_baskets, giant_items
                )
            )
        )
        == sorted(expected)
        != []
    )


def test_avoids_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS receipt", "id AS article")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS receipt", "id % 100000 AS article"
    )
    members_df = pairs.basket_members(
        large_basket_df.union(two_item_baskets_df), "receipt", "article"
    )
    assert collect_tuples(frequent_pairs(members_df, 3).groupBy("baskets").count()) == [
        (3, 50_000)
    ]
    assert collect_tuples(
        find_frequent_itemsets(members_df, 3).groupBy("baskets").count()
    ) == [(3, 50_000)]


def test_avoids_pair_explosion_for_large_baskets_with_small_overlap(spark):
    # Each of the five baskets has 50,000 items and shares three with the next basket.
    lines_df = spark.range(250_000).selectExpr(
        "id div 50000 AS receipt", "id - 3 * (id div 50000) AS article"
    )
    members_df = pairs.basket_members(lines_df, "receipt", "article")
    overlaps = [range(basket * 49_997, basket * 49_997 + 3) for basket in range(1, 5)]
    expected = [
        (*pair, 2, 2, 2) for overlap in overlaps for pair in combinations(overlap, 2)
    ]
    assert sorted(collect_tuples(frequent_pairs(members_df, 2))) == expected
    assert sorted(
        collect_tuples(
            find_frequent_itemsets(members_df, 2)
            .selectExpr("size(items) AS size")
            .groupBy("size")
            .count()
        )
    ) == [
        (2, 12),
        (3, 4),
    ]


@pytest.mark.parametrize("giant_items", [LARGE_BASKET_ITEMS, 6])
def test_finds_frequent_itemsets_of_any_size(spark, giant_items):
    rng = random.Random(8)
    lines = [(rng.randrange(150), rng.choice("abcdefghijkl")) for _ in range(700)]
    lines += [(200 + offset, item) for offset in range(4) for item in "acegikz"]
    itemset_support = Counter(
        items
        for basket in count_basket_items(lines)
        for size in range(2, len(basket) + 1)
        for items in combinations(sorted(basket), size)
    )
    itemsets_df = find_frequent_itemsets(
        create_basket_members_df(spark, lines), 4, giant_items
    )
    actual = sorted(
        (tuple(items), count) for items, count in collect_tuples(itemsets_df)
    )
    assert actual == sorted(
        (items, count) for items, count in itemset_support.items() if count >= 4
    )
    assert (tuple("acegikz"), 4) in actual


def test_similar_items_have_exact_scores_and_high_recall(spark):
    rng = random.Random(9)
    buyers_by_item = {
        f"i{item}": {
            0,
            *(item // 6 * 40 + rng.randrange(60) for _ in range(rng.randrange(2, 50))),
        }
        for item in range(180)
    }
    expected = {
        (
            item_a,
            item_b,
            len(buyers_a & buyers_b),
            len(buyers_a & buyers_b) / len(buyers_a | buyers_b),
        )
        for (item_a, buyers_a), (item_b, buyers_b) in combinations(
            sorted(buyers_by_item.items()), 2
        )
        if min(len(buyers_a), len(buyers_b)) >= 5
        and 5 * len(buyers_a & buyers_b) >= len(buyers_a | buyers_b)
    }
    members_df = create_basket_members_df(
        spark,
        [(buyer, item) for item, buyers in buyers_by_item.items() for buyer in buyers],
    )
    actual = collect_tuples(find_similar_items(members_df, 0.2, min_baskets=5))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected) > 100


def test_finds_similar_items_at_threshold_when_baskets_far_exceed_bins(spark):
    # Each item is in 9,000 baskets and shares 3,000 with the next item, giving a Jaccard similarity of 0.2.
    lines_df = spark.range(60 * 9_000).selectExpr(
        "id div 9000 AS article", "id div 9000 * 6000 + id % 9000 AS receipt"
    )
    actual = set(
        collect_tuples(
            find_similar_items(
                pairs.basket_members(lines_df, "receipt", "article"), 0.2
            )
        )
    )
    assert actual <= {(item, item + 1, 3_000, 0.2) for item in range(59)}
    assert len(actual) >= 56


def test_buyer_of_all_items_does_not_cause_candidate_explosion(spark, monkeypatch):
    # Each item has four exclusive buyers plus one buyer common to all items. Ten pairs share one more buyer.
    exclusive_lines = [
        (item * 4 + buyer, f"{item:04d}") for item in range(2_000) for buyer in range(4)
    ]
    shared_lines = [(-1, f"{item:04d}") for item in range(2_000)] + [
        (-2 - item // 2, f"{item:04d}") for item in range(20)
    ]
    candidate_counts = []
    original_prefix_filter = minhash._sharing_a_prefix

    def pair_totals_spy(bands_df):
        candidate_counts.append(pairs.generate_cooccurrences(bands_df).count())
        return pairs.pair_totals(bands_df)

    def prefix_filter_spy(*args):
        candidates_df = original_prefix_filter(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(minhash, "pair_totals", pair_totals_spy)
    monkeypatch.setattr(minhash, "_sharing_a_prefix", prefix_filter_spy)
    actual = collect_tuples(
        find_similar_items(
            create_basket_members_df(spark, exclusive_lines + shared_lines),
            0.2,
            min_baskets=5,
        )
    )
    assert sorted(actual) == [
        (f"{item:04d}", f"{item + 1:04d}", 2, 0.2) for item in range(0, 20, 2)
    ]
    assert sum(candidate_counts) < 20 * 2_000


def test_pairs_sharing_only_high_volume_buyers_are_pruned_before_scoring(
    spark, monkeypatch
):
    # Each item has 55 exclusive buyers plus five common to all items, giving a Jaccard similarity of 0.04.
    lines_df = spark.range(300 * 60).selectExpr(
        "id div 60 AS article", "IF(id % 60 < 5, -1 - id % 60, id) AS receipt"
    )
    duplicate_item_df = lines_df.where("article = 0").withColumn("article", F.lit(300))
    candidate_counts = []
    original_scorer = minhash._measured

    def scorer_spy(candidates_df, members_df):
        candidate_counts.append(candidates_df.count())
        return original_scorer(candidates_df, members_df)

    monkeypatch.setattr(minhash, "_measured", scorer_spy)
    actual = collect_tuples(
        find_similar_items(
            pairs.basket_members(
                lines_df.union(duplicate_item_df), "receipt", "article"
            ),
            0.2,
        )
    )
    assert actual == [(0, 300, 60, 1.0)]
    assert sum(candidate_counts) < 300
