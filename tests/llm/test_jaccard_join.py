"""Test that the grouped prefix join finds exactly the same similar pairs and clusters as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import (
    assert_query_matches,
    collect_multiset,
    documents,
    generate_text,
    generate_words,
)
from tillstar.llm import definitions, jaccard_join, queries
from tillstar.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tillstar.sources.scratch import materialize_with_count


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def links(shingle_sets: list[frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 0 < 3 * (len(set_a) + len(set_b)) <= 7 * len(set_a & set_b)
    ]


def apply_random_edits(
    base_words: list[str], rng: random.Random, num_edits: int, vocab_size: int
) -> str:
    words = list(base_words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words[rng.randrange(3) :])


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    chain_words = generate_words("chain", 200)
    boundary_words = generate_words("tie", 44)
    long_words = generate_words("long", 60_000)
    # Groups of variants with similarities above and below the threshold, so no group leader matches every member.
    texts = [
        apply_random_edits(generate_words(seed, 50), rng, rng.randint(0, 3), 2)
        for seed in range(4)
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 11)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(generate_words("miss", 44)),
        " ".join(generate_words("miss", 33)),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "Few Words",
        "few\twords ",
        "few words more",
        "É x",
        "é x",
        "a\0b",
        "a\0",
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:50_000] + generate_words("end", 1_000)),
        " ".join(long_words[:40_000]),
    ]
    texts += ["a " * 9, "a " * 5]
    texts += [
        generate_text(("own", i), 30) + " " + generate_text("footer", 40)
        for i in range(20)
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        (doc_id, generate_text(seed, 9))
        for doc_id, seed in zip((None, None, 900, 901, 901), "xyyzw")
    ]
    return [
        *enumerate(texts),
        *edge_case_rows,
        (902, generate_text("twice", 9)),
        (902, generate_text("twice", 9)),
    ]


def get_expected_clusters(rows: list[tuple]) -> list[set[int]]:
    clusters = [{i} for i in range(len(rows))]
    for a, b in links([shingles(text) for _, text in rows]):
        merged = clusters[a] | clusters[b]
        for i in merged:
            clusters[i] = merged
    return clusters


def test_clusters_match_brute_force(spark):
    rows = generate_corpus()
    expected = Counter(
        (
            doc_id,
            len(shingles(text)),
            min({rows[i][0] for i in members} - {None}, default=None),
            len(members),
        )
        for (doc_id, text), members in zip(rows, get_expected_clusters(rows))
    )
    assert collect_multiset(cluster_near_duplicates(documents(spark, rows))) == expected


def test_pairs_and_members_match_brute_force(spark):
    rows = generate_corpus()[:-7]
    sets = [shingles(text) for _, text in rows]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    result = find_similar_pairs(documents(spark, rows))

    edges = links(sets)
    degrees = Counter(node for edge in edges for node in edge)
    assert set(collect_tuples(result.members)) == {
        (doc_id, len(sets[doc_id]), canonical_ids[doc_id], degrees[doc_id])
        for doc_id, _ in rows
    }
    canonical_edges = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_multiset(result.pairs) == Counter(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in canonical_edges
    )


def test_keeps_one_complete_row_per_cluster(spark):
    base_text = generate_text("base", 80)
    rows = [
        (7, base_text),
        (3, base_text + " more"),
        (None, base_text),
        (5, "twice"),
        (5, "twice"),
        (6, ""),
        (6, ""),
        (None, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:3] for row in collect_tuples(deduped_df)) == Counter(
        (*rows[i], "mine") for i in (1, 3, 5, 6, 7)
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(2)
    base_words = generate_words("family", 150)
    rows = list(
        enumerate(apply_random_edits(base_words, rng, 2, 10_000) for _ in range(3_000))
    )
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs, sets, percent):
        pairs, count = materialize_with_count(pairs)
        pair_counts.append(count)
        return original_verify(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_tuples(clusters_df.groupBy("component_id").agg(F.count("*"))) == [
        (0, len(rows))
    ]
    assert sum(pair_counts) < 10 * len(rows)


def test_skewed_shingle_is_tiled_on_both_sides_and_each_pair_joins_once(spark):
    posting_counts = {"a": 1_500, "b": 2_000}
    exprs = [
        "7L AS token",
        "9 AS size",
        "9 AS largest",
        *(f"{count} AS crowd_{side}" for side, count in posting_counts.items()),
    ]
    left_df, right_df = (
        spark.range(count).selectExpr("id AS group", *exprs)
        for count in posting_counts.values()
    )

    for postings_df, sides in ((left_df, "ab"), (right_df, "ba")):
        tile_counts_df = (
            jaccard_join._replicate_to_tiles(postings_df, *sides)
            .groupBy("tile_a", "tile_b")
            .count()
        )
        assert (
            tile_counts_df.agg(F.max("count")).first()[0]
            < 1.25 * jaccard_join._TILE_SIZE
        )
    joined_df = jaccard_join._join_postings(left_df, right_df, F.lit(True))
    assert collect_tuples(
        joined_df.agg(F.count("*"), F.count_distinct("group_a", "group_b"))
    ) == [(3_000_000, 3_000_000)]


@pytest.mark.parametrize("options", [{"width": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        cluster_near_duplicates(documents(spark, []), **options)


def test_query_matches_reference_sql(spark, generated_dir):
    assert_query_matches(
        spark, queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL, generated_dir
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
