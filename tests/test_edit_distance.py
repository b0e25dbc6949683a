"""Test the signature-based edit distance join against a brute-force comparison. The typos are synthetic."""

import random

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.operators.edit_distance import edit_distance_join
from tillstar.queries.linkage import near_match_titles

ALPHABET = "ab é\N{WRAPPED PRESENT}"


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def create_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize(
    "max_edits, crowded", [(1, 300), (2, 300), (3, 300), (1, 0), (2, 0)]
)
def test_finds_all_matches_regardless_of_bucket_splitting(spark, max_edits, crowded):
    rng = random.Random(max_edits)
    texts = sorted(
        {
            "".join(rng.choices(ALPHABET, k=length))
            for length in range(30)
            for _ in range(3)
        }
    )
    variants = {add_typos(rng, text) for text in texts for _ in range(5)}
    candidate_pairs = [
        (text, variant)
        for text in texts
        for variant in variants
        if abs(len(text) - len(variant)) <= max_edits
    ]
    expected = sorted(
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := reference_edit_distance(*pair)) <= max_edits
    )
    assert (
        sorted(
            collect_tuples(
                edit_distance_join(
                    create_text_df(spark, texts),
                    create_text_df(spark, variants),
                    max_edits,
                    crowded,
                )
            )
        )
        == expected
    )


def test_avoids_all_pairs_comparison_when_texts_differ_in_one_chunk(spark):
    # A cross join would require five billion comparisons.
    accounts_df = spark.range(100_000).selectExpr(
        "repeat('guest account ', 5) || lpad(id, 5, '0') AS text"
    )
    mistyped_accounts_df = spark.range(50_000).selectExpr(
        "repeat('guest account ', 5) || lpad(id, 5, '0') || 'x' AS text"
    )
    matches_df = edit_distance_join(accounts_df, mistyped_accounts_df, 1)
    assert collect_tuples(
        matches_df.selectExpr("count(*)", "bool_and(other = text || 'x')")
    ) == [(50_000, True)]


def test_long_texts_are_compared_without_truncation(spark):
    text = "".join(random.Random(4).choices("abcdefgh", k=20_000))
    variants = [f"x{text}y", text[:-1] + "z", text[:-3] + "xyz"]
    matches_df = edit_distance_join(
        create_text_df(spark, [text]), create_text_df(spark, variants), 2
    )
    assert {
        variant: distance for _, variant, distance in collect_tuples(matches_df)
    } == {variants[0]: 2, variants[1]: 1}


def may_be_within_two_edits(left: str, right: str) -> bool:
    """Return whether the strings could be within an edit distance of two.

    Two edits change the length by at most two and leave at least one of three chunks unchanged.
    """
    chunk_size = len(left) // 3
    chunks = (
        left[:chunk_size],
        left[chunk_size : 2 * chunk_size],
        left[2 * chunk_size :],
    )
    return abs(len(left) - len(right)) <= 2 and any(chunk in right for chunk in chunks)
