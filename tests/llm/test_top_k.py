"""Tests that top-k search with norm and coordinate pruning matches brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up_corpus import assert_query_matches, collect_multiset, documents
from tillstar.llm import definitions, queries
from tillstar.llm.kernels import norm_buckets
from tillstar.llm.kernels.norm_buckets import NO_THRESHOLD, Vectors, search
from tillstar.llm.top_k import quantize, top_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int, skip_own_id: bool = True
) -> Counter:
    results = Counter()
    for query_id, query in query_rows:
        eligible_rows = [
            row for row in candidates if not (skip_own_id and row[0] == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible_rows
        )
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


def generate_vectors(count: int, width: int, scale_sigma: float) -> list[tuple]:
    rng = np.random.default_rng(width)
    values = rng.normal(0, 20, (count, width)) * rng.lognormal(
        0, scale_sigma, (count, 1)
    )
    return list(enumerate(values.astype(int).tolist()))


@pytest.mark.parametrize("width, spread", [(2, 0.0), (3, 0.1), (8, 1.5)])
def test_kernel_prunes_candidates_and_matches_brute_force(monkeypatch, width, spread):
    rows = sorted(
        generate_vectors(3_000, width, spread), key=lambda row: -math.hypot(*row[1])
    )
    ids, values = map(np.array, zip(*rows))
    stripe = Vectors(ids, values, np.linalg.norm(values, axis=1))
    original_prune = norm_buckets._coordinate_pruned
    pair_counts = []

    def prune_spy(query_vectors, query_indices, thresholds, bucket):
        hits = original_prune(query_vectors, query_indices, thresholds, bucket)
        pair_counts.append((len(hits.id), len(query_indices) * len(bucket.ids)))
        return hits

    monkeypatch.setattr(norm_buckets, "_coordinate_pruned", prune_spy)
    hits = search(
        stripe.part(slice(None, None, 100)), np.full(30, NO_THRESHOLD), stripe, 3, True
    )
    actual = Counter(
        zip(
            ids[::100][hits.query].tolist(),
            [1, 2, 3] * 30,
            hits.id.tolist(),
            hits.score.tolist(),
        )
    )
    assert actual == brute_force_top_k(rows[::100], rows, 3)
    verified_pairs, total_pairs = np.sum(pair_counts, axis=0)
    assert verified_pairs < 0.7 * total_pairs


@pytest.mark.parametrize("k, skip_own_id", [(5, True), (90, False)])
def test_handles_edge_case_rows_across_stripes(spark, k, skip_own_id):
    valid_rows = generate_vectors(400, 4, 1.0) + [
        (vec_id, [90, 90, 0, 1]) for vec_id in range(1_000, 1_200)
    ]
    valid_rows += [(2_000, [0, 0, 0, 0]), (2_010, []), (2_020, [7])]
    valid_rows += [(2_030, [2_000_000_001, 1]), (2_040, [2_000_000_001, 2])]
    valid_rows += [valid_rows[10], (20, [-1, 2, -3, 4])]
    invalid_rows = [
        (None, [1, 1, 1, 1]),
        (3_000, None),
        (3_010, [1, None, 1, 1]),
        (3_020, [2**62, 2**62]),
    ]
    vectors_df = documents(spark, valid_rows + invalid_rows, SCHEMA)
    queries_df = vectors_df.where("coalesce(vec_id, 0) % 10 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, k, skip_own_id, stripe_values=200
    )
    assert collect_multiset(result_df) == brute_force_top_k(
        [row for row in valid_rows if row[0] % 10 == 0], valid_rows, k, skip_own_id
    )


@pytest.mark.parametrize(
    "asking, candidates",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1, 5])], [(1, [1]), (2, [-3])])],
)
def test_handles_empty_inputs_and_fewer_than_k_candidates(spark, asking, candidates):
    result_df = top_inner_products(
        documents(spark, asking, SCHEMA), documents(spark, candidates, SCHEMA), 3
    )
    assert collect_multiset(result_df) == brute_force_top_k(asking, candidates, 3)


def test_quantize_scales_values_and_nulls_invalid_ones(spark):
    df = documents(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 1e30],)],
        "values array<float>",
    )
    assert df.select(quantize("values", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, generated_dir):
    assert_query_matches(
        spark,
        queries.nearest_embeddings,
        definitions.NEAREST_EMBEDDINGS_SQL,
        generated_dir,
    )
