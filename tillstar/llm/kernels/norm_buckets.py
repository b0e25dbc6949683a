"""Top-k maximum inner product search for a block of queries over a stripe of vectors sorted by descending norm.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). A query's *minimum score* is a lower bound on its k-th best
score. Dividing it by the query norm and the largest norm in a bucket gives the *local threshold*, the cosine similarity
that a vector in that bucket must reach. Above 1, the bucket is skipped. Close to 1, a few coordinates prune most of the
bucket. Otherwise vectors are pruned only by norm. Exact inner products are computed for the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillstar.llm.kernels.ragged import run_start_mask

NO_THRESHOLD = np.iinfo(np.int64).min + 1
# Bounds are computed in floating point. This tolerance keeps rounding errors from pruning a valid result.
TOLERANCE = 1e-6

_COORDINATE_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
_BUCKET_NORM_RATIO = 0.9
_BUCKET_SIZES = 32, 1024
_VALUES_PER_BATCH = 1 << 20


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(*(column[rows] for column in self))


class Hits(NamedTuple):
    """Search results. `query` holds the row index of the query for each hit."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


def search(
    queries: Vectors, min_scores: np.ndarray, stripe: Vectors, k: int, skip_own_id: bool
) -> Hits:
    """Return each query's top `k` hits that reach its minimum score, ordered by query, descending score and ID."""
    min_scores = min_scores.copy()
    top_hits = Hits(*np.empty((3, 0), np.int64))
    for bucket in _iter_norm_buckets(stripe):
        thresholds = (
            min_scores / np.maximum(queries.norms * bucket.norms[0], 0.5) - TOLERANCE
        )
        if (thresholds > 1).all():
            break
        coordinate_rows = np.flatnonzero(
            (thresholds >= _COORDINATE_THRESHOLD) & (thresholds <= 1)
        )
        norm_rows = np.flatnonzero(thresholds < _COORDINATE_THRESHOLD)
        bucket_hits = [
            _coordinate_pruned(
                queries, coordinate_rows, thresholds[coordinate_rows], bucket
            ),
            _search_with_norm_pruning(
                queries, norm_rows, min_scores[norm_rows], bucket, k, skip_own_id
            ),
        ]
        hits = Hits(*map(np.concatenate, zip(top_hits, *bucket_hits)))
        is_valid = (hits.score >= min_scores[hits.query]) & ~(
            skip_own_id & (hits.id == queries.ids[hits.query])
        )
        top_hits = _select_top_k(
            Hits(*(column[is_valid] for column in hits)), k, min_scores
        )
    return top_hits


def _iter_norm_buckets(stripe: Vectors) -> Iterator[Vectors]:
    """Yield buckets of vectors with similar norms, each small enough to fit in the CPU cache."""
    start, negated_norms = 0, -stripe.norms
    while start < len(negated_norms):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_NORM_RATIO, "right"
            )
            - start
        )
        stop = start + int(np.clip(n_similar, *_BUCKET_SIZES))
        yield stripe.part(slice(start, stop))
        start = stop


def _search_with_norm_pruning(
    queries: Vectors,
    rows: np.ndarray,
    min_scores: np.ndarray,
    bucket: Vectors,
    k: int,
    skip_own_id: bool,
) -> Hits:
    """Score only the vectors whose norm is large enough for at least one of the selected queries."""
    active_queries = queries.part(rows)
    min_norm = (min_scores / np.maximum(active_queries.norms, 0.5)).min(initial=np.inf)
    bucket = bucket.part(
        slice(np.count_nonzero(bucket.norms * (1 + TOLERANCE) >= min_norm))
    )
    # Doubles are exact while every partial sum is under 2**53, and far faster than integers.
    exact_type = (
        np.float64
        if active_queries.norms.max(initial=0) * bucket.norms.max(initial=0) < 2.0**52
        else np.int64
    )
    scores = (
        active_queries.values.astype(exact_type) @ bucket.values.astype(exact_type).T
    ).astype(np.int64)
    if skip_own_id:
        scores[active_queries.ids[:, None] == bucket.ids] = NO_THRESHOLD - 1
    is_candidate = scores >= min_scores[:, None]
    if np.count_nonzero(is_candidate) > 2 * k * len(rows):
        is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    query_idx, vector_idx = np.divmod(
        np.flatnonzero(is_candidate), max(len(bucket.ids), 1)
    )
    return Hits(rows[query_idx], bucket.ids[vector_idx], scores[query_idx, vector_idx])


def _coordinate_pruned(
    queries: Vectors, rows: np.ndarray, thresholds: np.ndarray, bucket: Vectors
) -> Hits:
    """Score only the vectors whose direction is within bounds on each of the query's largest coordinates.

    The angles of two vectors to an axis differ by no more than the angle between them.
    """
    active_queries = queries.part(rows)
    directions = active_queries.values / np.maximum(active_queries.norms, 1)[:, None]
    bucket_coords = np.ascontiguousarray(
        (bucket.values / np.maximum(bucket.norms, 1)[:, None]).T
    )
    max_angles = np.arccos(thresholds)
    is_candidate = np.ones((len(rows), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(directions[np.arange(len(rows)), axes].clip(-1, 1))
        low, high = np.cos(
            np.clip([angles + max_angles, angles - max_angles], 0, np.pi)
        )[:, :, None]
        is_candidate &= (bucket_coords[axes] >= low - TOLERANCE) & (
            bucket_coords[axes] <= high + TOLERANCE
        )

    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(_VALUES_PER_BATCH // len(bucket_coords), 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        scores[batch] = np.einsum(
            "ij,ij->i",
            active_queries.values[query_idx[batch]],
            bucket.values[vector_idx[batch]],
        )
    return Hits(rows[query_idx], bucket.ids[vector_idx], scores)


def _select_top_k(hits: Hits, k: int, min_scores: np.ndarray) -> Hits:
    """Return the top `k` hits per query. For queries with `k` hits, raise `min_scores` in place to the k-th score."""
    order = np.lexsort((hits.id, -hits.score, hits.query))
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        np.where(run_start_mask(hits.query[order]), positions, 0)
    )
    kth_idx = order[ranks == k - 1]
    min_scores[hits.query[kth_idx]] = hits.score[kth_idx]
    return Hits(*(column[order[ranks < k]] for column in hits))
