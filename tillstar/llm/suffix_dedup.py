"""Exact substring deduplication using blockwise suffix arrays.

A *window* is the first `length` bytes of a suffix. Identical windows have the same anchor, so anchors partition the
corpus's suffixes into groups that can be sorted independently. A *segment* is the substring that covers a run of
consecutive windows with the same anchor.

1. Count the anchors. A window whose anchor occurs only once is unique, so its text is never sorted.
2. Extract the remaining segments and deduplicate them with a count, so identical copies are shuffled as one row.
3. Split the segments of hot anchors using longer anchors, falling back to the whole window.
4. In each task, concatenate segments into blocks and sort each block's suffixes using a difference cover, one bucket
   at a time. A window is unique if neither neighbor in the suffix array starts with the same bytes.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.jobs import (
    Batches,
    bounded,
    select_keyed_texts,
    map_batches,
    row_key,
    stored_result,
    rebatch_by_key,
)
from tillstar.llm.kernels.anchors import find_anchor_runs
from tillstar.llm.kernels.ragged import (
    RaggedArray,
    bounded_slices,
    concat_ranges,
    run_start_mask,
)
from tillstar.llm.kernels.suffix_sort import mark_repeated_windows
from tillstar.operators.joins import size_aware_join, lookup_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ANCHOR_LENGTH = 32
_BLOCK_BYTES = 1 << 20
_BUCKET_BYTES = 8 << 20
# An anchor is hot if its segments exceed the average partition size, clamped to these bounds.
_CROWDED_BYTES = 64 << 10, 8 << 20

_RUN_SCHEMA = (
    "doc_id long, text_hash long, anchor long, start int, windows int, recurs boolean"
)
_SEGMENT_SCHEMA = (
    "doc_id long, text_hash long, anchor long, start int, copies long, text binary"
)
_WINDOW_SCHEMA = "doc_id long, text_hash long, start int, windows int"
_SPANS_SCHEMA = "spans array<struct<start long, stop long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `length` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, the UTF-8 size `n_bytes`, the maximal removed `spans` as byte offsets with
    an exclusive `stop`, and the `kept` bytes, which may be cut mid-character. Other columns are ignored.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Null text is treated as empty. Every row is a separate document, even if its ID is null or
    duplicated, so duplicate rows of at least `length` bytes lose all their text. Long texts are never truncated.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = select_keyed_texts(docs, id_column, text_column)
    joined = texts.select(row_key(), "doc_id", "text").join(
        _find_duplicate_spans(texts, length), "key", "left"
    )
    return map_batches(
        joined.drop("key"),
        _remove_spans,
        f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary",
    )


@stored_result
def _find_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    candidate_runs = _find_candidate_runs(texts, length)
    candidate_docs = (
        texts.withColumn("key", row_key()).join(candidate_runs, "key").drop("key")
    )
    segments = _split_hot_anchors(
        map_batches(
            candidate_docs,
            partial(_extract_run_segments, length=length),
            _SEGMENT_SCHEMA,
        ),
        length,
    )
    sorted_segments = segments.repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    unique_runs = map_batches(
        sorted_segments, partial(_find_unique_windows, length=length), _WINDOW_SCHEMA
    )
    unique_by_doc = unique_runs.groupBy(row_key()).agg(
        F.collect_list(F.struct("start", "windows")).alias("cleared")
    )
    doc_runs = candidate_runs.join(unique_by_doc, "key", "left").select(
        "key.*", "runs", "cleared"
    )
    spans = map_batches(
        doc_runs,
        partial(_compute_covered_spans, length=length),
        f"doc_id long, text_hash long, {_SPANS_SCHEMA}",
    )
    return spans.where(F.size("spans") > 0).select(row_key(), "spans")


@stored_result
def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the `runs` of potentially duplicated windows for each document `key`."""
    runs = materialize(
        map_batches(texts, partial(_extract_anchor_runs, length=length), _RUN_SCHEMA)
    )
    occurrences = F.sum(F.col("recurs").cast("int") + 1)
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(occurrences.alias("places"))
        .where("places > 1")
        .select("anchor")
    )
    candidate_runs = lookup_join(runs, repeated_anchors, ["anchor"], "left_semi")
    return candidate_runs.groupBy(row_key()).agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("runs")
    )


def _split_hot_anchors(segments: DataFrame, length: int) -> DataFrame:
    """Deduplicate segments and split hot anchors so that each anchor fits in one task, preserving all windows."""
    segments, total_bytes = _deduplicate_segments(segments)
    max_anchor_bytes = int(
        np.clip(
            total_bytes / get_shuffle_partitions(segments.sparkSession), *_CROWDED_BYTES
        )
    )
    non_hot_segments = []
    for anchor_length in (length - length // 12, length):
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
        hot_anchors, count = materialize_with_count(
            anchor_sizes.where(F.col("size") > max_anchor_bytes).select("anchor")
        )
        if not count:
            break
        non_hot_segments.append(
            size_aware_join(segments, hot_anchors, ["anchor"], count, how="left_anti")
        )
        hot_segments = size_aware_join(
            segments, hot_anchors, ["anchor"], count, how="left_semi"
        )
        split_segments = partial(
            _split_by_longer_anchors, length=length, anchor_length=anchor_length
        )
        segments, _ = _deduplicate_segments(
            map_batches(hot_segments, split_segments, _SEGMENT_SCHEMA)
        )
    return reduce(DataFrame.unionByName, non_hot_segments, segments).drop("size")


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate segments, summing `copies`, and return them with their total size in bytes.

    An arbitrary location is kept for duplicates, since location only matters for segments that occur once.
    """
    location_columns = [
        F.any_value(name).alias(name) for name in ("doc_id", "text_hash", "start")
    ]
    deduplicated = segments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *location_columns
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated.withColumn("size", F.length("text")), size=F.sum("size")
    )
    return materialized, metrics["size"] or 0


def _extract_anchor_runs(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        runs = find_anchor_runs(
            RaggedArray.of_bytes(batch["text"]),
            length,
            min(_ANCHOR_LENGTH, (length + 1) // 2),
        )
        columns = {
            "anchor": runs.anchor,
            "start": np.int32(runs.start),
            "windows": np.int32(runs.windows),
        }
        yield pa.record_batch(
            _take_keys(batch, runs.text) | columns | {"recurs": runs.recurs}
        )


def _extract_run_segments(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        starts, window_counts, anchors = (
            RaggedArray.of_lists(batch["runs"], name)
            for name in ("start", "windows", "anchor")
        )
        doc_offsets = np.zeros(len(batch), np.int64)
        copies = np.ones(len(batch), np.int64)
        sizes = window_counts.values + length - 1
        yield from _build_segments(
            batch,
            doc_offsets,
            copies,
            starts.rows,
            starts.values,
            sizes,
            anchors.values,
        )


def _split_by_longer_anchors(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", _BLOCK_BYTES):
        runs = find_anchor_runs(
            RaggedArray.of_bytes(batch["text"]), length, anchor_length
        )
        doc_offsets = batch["start"].to_numpy()
        copies = batch["copies"].to_numpy()
        yield from _build_segments(
            batch,
            doc_offsets,
            copies,
            runs.text,
            runs.start,
            runs.windows + length - 1,
            runs.anchor,
        )


def _build_segments(
    batch: pa.RecordBatch,
    doc_offsets: np.ndarray,
    copies: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Slice segments from the given `rows` of a batch.

    `doc_offsets` and `copies` hold each input text's offset in its document and its occurrence count.
    """
    texts = RaggedArray.of_bytes(batch["text"])
    for chunk in bounded_slices(sizes, _BLOCK_BYTES):
        chunk_rows = rows[chunk]
        columns = {
            "anchor": anchors[chunk],
            "start": (doc_offsets[chunk_rows] + starts[chunk]).astype(np.int32),
            "copies": copies[chunk_rows],
            "text": texts.slices(
                texts.offsets[chunk_rows] + starts[chunk], sizes[chunk]
            ).to_binary(),
        }
        yield pa.record_batch(_take_keys(batch, chunk_rows) | columns)


def _find_unique_windows(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each block and yield the runs of candidate windows that occur only once."""
    for block in rebatch_by_key(batches, "anchor", "text", _BLOCK_BYTES):
        anchors = block["anchor"].to_numpy()
        block = block.filter(np.isin(anchors, anchors[block["copies"].to_numpy() == 1]))
        if not len(block):
            continue
        texts = RaggedArray.of_bytes(block["text"])
        windows = RaggedArray.of_lengths(
            concat_ranges(texts.offsets[:-1], texts.lengths - length + 1),
            texts.lengths - length + 1,
        )
        is_repeated = mark_repeated_windows(
            texts.values,
            windows.values,
            length,
            max(_BUCKET_BYTES // max(length, 64), 2),
        )
        unique_windows = windows.where(
            ~is_repeated[windows.values]
            & (block["copies"].to_numpy() == 1)[windows.rows]
        )

        rows = unique_windows.rows
        run_starts = np.flatnonzero(
            run_start_mask(rows, unique_windows.values - np.arange(len(rows)))
        )
        run_rows = rows[run_starts]
        doc_offsets = (
            block["start"].to_numpy()[run_rows]
            + unique_windows.values[run_starts]
            - texts.offsets[run_rows]
        )
        counts = np.diff(run_starts, append=len(rows))
        yield pa.record_batch(
            _take_keys(block, run_rows)
            | {"start": np.int32(doc_offsets), "windows": np.int32(counts)}
        )


def _compute_covered_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate windows (those in `runs` but not in `cleared`) into maximal spans."""
    for batch in batches:
        # Candidate runs are disjoint and contain the unique (`cleared`) runs, so a window is a duplicate if an odd
        # number of run boundaries lie at or before it.
        boundaries = np.concatenate([*_edges(batch["runs"]), *_edges(batch["cleared"])])
        boundaries, counts = np.unique(boundaries, return_counts=True)
        boundaries = boundaries[counts % 2 == 1]
        starts = boundaries[::2]
        stops = boundaries[1::2] + length - 1
        merge_indices = np.flatnonzero(starts[1:] <= stops[:-1])
        starts = np.delete(starts, merge_indices + 1)
        stops = np.delete(stops, merge_indices)

        offsets = pa.array(
            np.searchsorted(starts >> 32, np.arange(len(batch) + 1)), pa.int32()
        )
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, stops & 0xFFFFFFFF], ["start", "stop"]
        )
        yield batch.select(["doc_id", "text_hash"]).append_column(
            "spans", pa.ListArray.from_arrays(offsets, spans)
        )


def _edges(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run, with the row index packed into the upper 32 bits."""
    starts = RaggedArray.of_lists(runs, "start")
    packed_starts = starts.rows << 32 | starts.values
    return packed_starts, packed_starts + RaggedArray.of_lists(runs, "windows").values


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        texts = RaggedArray.of_bytes(batch["text"])
        starts, stops = (
            RaggedArray.of_lists(batch["spans"], name) for name in ("start", "stop")
        )
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[
            concat_ranges(
                texts.offsets[starts.rows] + starts.values, stops.values - starts.values
            )
        ] = False
        deduplicated = texts.where(keep_mask).to_binary()
        columns = {
            "n_bytes": texts.lengths,
            "spans": batch["spans"].fill_null([]),
            "kept": deduplicated,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def _take_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
