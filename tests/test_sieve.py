"""Test that the prefilter has no false negatives, even when nearly all its bits are set."""

import pytest

from tests.comparing import collect_tuples
from tillstar.operators.sieve import prefilter_rows, split_duplicate_candidates


@pytest.mark.parametrize("slots, most_suspects", [(1, 2_000), (10_000, 220)])
def test_all_rows_with_duplicate_keys_are_candidates(spark, slots, most_suspects):
    df = spark.range(2_000).selectExpr("id", "nullif(id % 1900, 0) AS key")
    unique_ids, candidate_ids = (
        [row[0] for row in collect_tuples(split_df)]
        for split_df in split_duplicate_candidates(df, ["key"], slots)
    )
    assert sorted(unique_ids + candidate_ids) == list(range(2_000))
    assert {*range(100), *range(1_900, 2_000)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_suspects


@pytest.mark.parametrize("slots, most_rows", [(1, 2_000), (10_000, 120)])
def test_prefilter_returns_rows_matching_any_lookup_exactly_once(
    spark, slots, most_rows
):
    df = spark.range(2_000).selectExpr("id", "string(nullif(id, 1999)) AS name")
    lookup_dfs = [
        spark.range(100).selectExpr("int(id) AS id"),
        spark.range(2).selectExpr("string(NULL) AS name"),
    ]
    result_ids = [
        row[0] for row in collect_tuples(prefilter_rows(df, *lookup_dfs, slots=slots))
    ]
    assert {*range(100), 1_999} <= set(result_ids) and len(set(result_ids)) == len(
        result_ids
    ) <= most_rows
