"""Tests for suffix sorting against Python's sort, and for substring deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import documents, generate_text
from tillstar.llm import queries, suffix_dedup
from tillstar.llm.kernels.anchors import find_anchor_runs
from tillstar.llm.kernels.ragged import RaggedArray
from tillstar.llm.kernels.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tillstar.llm.suffix_dedup import remove_duplicate_substrings

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"ab" * 40, b"\0" * 70, b"a" * 130]
repetitive_bytes = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=25).map(b"".join)


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results[
            doc_id, len(text), tuple(zip(boundaries[::2], boundaries[1::2])), deduped
        ] += 1
    return results


def collect_dedup_results(spark, rows: list[tuple], length: int) -> Counter:
    results = collect_tuples(
        remove_duplicate_substrings(documents(spark, rows), length)
    )
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in results
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=40, deadline=None, database=None)
@given(repetitive_bytes, st.integers(20, 400))
def test_buckets_partition_suffix_array_within_size_limit(text, bucket_size):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(repetitive_bytes | st.binary(max_size=60), max_size=5),
    st.integers(1, 40),
    st.integers(0, 30),
)
def test_each_window_has_one_content_defined_anchor(texts, anchor_length, extra_length):
    texts, length = [
        *texts,
        *(text[1:] for text in texts),
    ], anchor_length + extra_length
    runs = find_anchor_runs(
        RaggedArray.of_bytes(pa.array(texts, pa.binary())), length, anchor_length
    )
    windows = [
        (row, start + step, anchor)
        for row, start, count, anchor, _ in zip(*runs)
        for step in range(count)
    ]
    expected_positions = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]
    assert [window[:2] for window in windows] == expected_positions
    anchors = {
        (texts[row][start : start + length], anchor) for row, start, anchor in windows
    }
    assert len(anchors) == len(dict(anchors))


def test_handles_edge_case_rows_and_duplicates_near_length_threshold(spark):
    at_threshold = "".join(f"{n:04d}" for n in range(50))
    below_threshold = "".join(f"{n:03d};" for n in range(50))[:199]
    long_text = generate_text(0, 50_000)
    texts = [
        f"a{at_threshold}b",
        f"c{at_threshold}d",
        f"a{below_threshold}b",
        f"c{below_threshold}d",
        None,
        "",
        "tiny",
        "tiny",
        "é" * 100,
        "ü" * 101,
    ]
    texts += [
        f"{generate_text(1, 40)}|{generate_text(2, 9)}|{generate_text(1, 40)}",
        "x" * 200,
        "y" * 201,
        "z" * 5_000,
        "abc" * 900,
    ]
    texts += [
        long_text,
        "<" + long_text[-300:],
        long_text[32_700:33_100] + long_text[90_000:90_250],
        at_threshold[:100],
        at_threshold[100:],
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (50, generate_text(3, 45)),
        (50, generate_text(5, 60)),
    ]
    rows += [(51, generate_text(6, 60))] * 2
    assert collect_dedup_results(spark, rows, 200) == brute_force_dedup(rows, 200)


@pytest.mark.parametrize("length", [1, 24])
def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "_CROWDED_BYTES", (100, 100))
    rng = random.Random(3)
    fillers = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(401)]
    rows = [
        (doc_id, f"{fillers[doc_id]}a line on every page{fillers[doc_id + 1]}")
        for doc_id in range(400)
    ]
    assert collect_dedup_results(
        spark, [*rows, (400, "Z")], length
    ) == brute_force_dedup([*rows, (400, "Z")], length)


def test_handles_empty_input(spark):
    assert not collect_dedup_results(spark, [], 200)


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    expected = brute_force_dedup(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 200
    )
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.001")).drop(
        "spans"
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    )
