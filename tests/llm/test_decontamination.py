"""Test that the prefix-filtered join flags exactly the same words as a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import (
    assert_query_matches,
    documents,
    generate_text,
    generate_words,
)
from tillstar.llm import definitions, queries
from tillstar.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    docs: list, items: list, window: int = 10, percent: int = 100, shingle: int = 4
) -> Counter:
    item_ngrams = [
        (item_id, words[start : start + window])
        for item_id, words in ((item_id, split(text)) for item_id, text in items)
        for start in range(max(len(words) - window + 1, bool(words)))
    ]

    def meets_containment_threshold(span: list, ngram: list) -> bool:
        offsets = range(max(len(ngram) - shingle + 1, 1))
        num_matches = sum(
            span[i : i + shingle] == ngram[i : i + shingle] for i in offsets
        )
        return 100 * num_matches >= percent * len(offsets)

    results = Counter()
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for item_id, ngram in item_ngrams:
            candidate_starts = {
                i - offset
                for i, word in enumerate(words)
                if word in ngram
                for offset in range(len(ngram))
            }
            for start in candidate_starts:
                if 0 <= start <= len(words) - len(
                    ngram
                ) and meets_containment_threshold(
                    words[start : start + len(ngram)], ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(map(str, item_ids - {None}))),
        ] += 1
    return results


def collect_contamination(
    spark, docs: list[tuple], items: list[tuple], **options
) -> Counter:
    contamination_df = find_contamination(
        documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA), **options
    )
    return Counter(
        (*row[:3], tuple(row[3]), tuple(row[4]))
        for row in collect_tuples(contamination_df)
    )


@pytest.mark.parametrize("max_broadcast_shingles", [1_000, 14])
def test_edge_case_documents_and_items_match_brute_force(spark, max_broadcast_shingles):
    words = generate_words("item", 14)
    items = [(2, " ".join(words)), (10, " ".join(words[:10])), (2, " ".join(words))]
    items += [(3, "Short one"), (4, "Lone"), (5, None)]
    items += [
        (6, "?!"),
        (None, generate_text("nameless", 11)),
        (7, "la " * 12),
        (8, "Élan vital"),
    ]
    texts = [
        " ".join(words),
        "x " + "_-\n".join(words[2:12]),
        " ".join(words[:9]),
        " ".join(words[9:]),
        None,
        "",
        "short",
    ]
    texts += ["one", "A SHORT, one; lone", generate_text("nameless", 11)]
    texts += ["la " * 9, "la " * 30, "élan vital", " ".join(words[::-1])]
    texts += [generate_text("long", 30_000) + " " + " ".join(words[4:])]
    docs = [
        *enumerate(texts),
        (None, "lone"),
        (None, "alone"),
        (40, "lone wolf"),
        (40, "lone wolf"),
        (40, "wolf"),
    ]
    assert collect_contamination(
        spark, docs, items, max_broadcast_shingles=max_broadcast_shingles
    ) == brute_force_contamination(docs, items)


def test_partial_containment_needs_longer_prefixes(spark):
    rng = random.Random(4)
    docs, items = (
        [
            (row_id, " ".join(rng.choices("abcd", k=rng.randint(5, max_words))))
            for row_id in range(num_rows)
        ]
        for num_rows, max_words in ((60, 40), (8, 12))
    )
    expected = brute_force_contamination(docs, items, window=8, percent=70, shingle=2)
    assert expected != brute_force_contamination(docs, items, window=8, shingle=2)
    assert (
        collect_contamination(spark, docs, items, window=8, percent=70, shingle=2)
        == expected
    )


def test_preserves_uncontaminated_rows(spark):
    docs = documents(
        spark,
        [
            (1, "a leaked answer"),
            (1, "a clean text"),
            (None, None),
            (None, "Leaked, answer!"),
        ],
    )
    clean_df = drop_contaminated(
        docs, documents(spark, [(0, "leaked answer")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert {row[:3] for row in collect_tuples(clean_df)} == {
        (1, "a clean text", "mine"),
        (None, None, "mine"),
    }


@pytest.mark.parametrize("docs, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_handles_empty_input(spark, docs, items):
    assert collect_contamination(spark, docs, items) == brute_force_contamination(
        docs, items
    )


def test_query_matches_reference_sql(spark, generated_dir):
    assert_query_matches(
        spark,
        queries.benchmark_contamination,
        definitions.BENCHMARK_CONTAMINATION_SQL,
        generated_dir,
    )
