"""Detect benchmark contamination with a prefix-filtered set similarity join between item windows and documents.

A *window* is `window` consecutive words of an item, or the whole item if it is shorter, represented as a set of
positional shingles. A document span matches the window if at least `percent` percent of those shingles occur at the
same offsets, so 100 percent is an exact word match. Under any fixed ordering, a matching span must contain one of the
window's first few shingles, called its *prefix*.

1. Count each benchmark shingle across the corpus, and select the rarest shingles of each window as its prefix.
2. Join the document shingles to the prefixes to generate candidates.
3. Drop candidates where the document is too short or the window would extend past either end of it.
4. Verify the remaining candidates by comparing the actual words.

Both scans filter out non-benchmark shingles on the map side, so only a few context words around each match are
shuffled, never the full corpus.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.jobs import (
    Batches,
    bounded,
    select_keyed_texts,
    map_batches,
    row_key,
    stored_result,
    drop_rejected,
)
from tillstar.llm.kernels.ragged import RaggedArray, bounded_slices, concat_ranges
from tillstar.llm.kernels.words import ASCII_NON_ALPHANUMERIC, Words
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_SHINGLES = 2_000_000
_WORDS_PER_BATCH = 1 << 19

_WINDOWS_SCHEMA = "item string, words array<binary>, width int, tokens array<long>"
_MATCHES_SCHEMA = "doc_id long, text_hash long, n_words long, token long, place long, near array<binary>, near_start long"


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    percent: int = 100,
    shingle: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `n_hit` (number of words covered by a matched window),
    `hit_words` (their 0-based positions) and `items` (sorted string IDs of the matched benchmark items).

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Benchmarks above `max_broadcast_shingles` are split into chunks of about that size, with
    separate corpus scans for each chunk.

    Null or empty text has no words in either input. Texts are never truncated. Every document row gets a result row,
    even if its ID is null or duplicated. Item IDs are deduplicated; an item with a null ID contributes matched words
    but is not listed. Shingle frequency ties are broken by offset, which does not affect the result. An empty
    benchmark produces no matches. Other columns are ignored.
    """
    texts = select_keyed_texts(docs_df, id_column, text_column)
    return _compute_contamination(
        texts, benchmark, window, percent, shingle, max_broadcast_shingles
    ).drop("text_hash")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    percent: int = 100,
    shingle: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs_df` for which `find_contamination` finds no match, preserving all columns."""
    texts = select_keyed_texts(docs_df, id_column, text_column)
    contamination_df = _compute_contamination(
        texts, benchmark, window, percent, shingle, MAX_BROADCAST_SHINGLES
    )
    return drop_rejected(
        docs_df, contamination_df.where("n_hit > 0"), id_column, text_column
    )


@stored_result
def _compute_contamination(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    shingle: int,
    limit: int,
) -> DataFrame:
    if min(window, shingle) < 1 or not 0 < percent <= 100:
        raise ValueError(
            "window and shingle must be at least 1, and percent from 1 to 100"
        )
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")
    )
    item_windows_df = map_batches(
        items_df,
        partial(_extract_windows, window=window, shingle=shingle),
        _WINDOWS_SCHEMA,
    )
    hex_words = F.transform("words", lambda word: F.hex(word))
    item_windows_df = materialize(
        item_windows_df.withColumn(
            "window", F.unhex(F.md5(F.array_join(hex_words, " ")))
        )
    )

    windows_df = (
        item_windows_df.drop("item")
        .dropDuplicates(["window"])
        .withColumn("shingles", F.size("tokens"))
    )
    shingles_df = windows_df.select(
        "*", F.posexplode("tokens").alias("offset", "token")
    ).drop("tokens")
    partial_counts_df = _scan_by_shingle_chunk(
        texts, shingles_df, limit, _count_shingles, "token long, count long"
    )
    frequencies_df = partial_counts_df.groupBy("token").agg(
        F.sum("count").alias("count")
    )
    prefixes_df = materialize(
        _select_prefix_shingles(
            lookup_join(shingles_df, frequencies_df, ["token"]), percent
        )
    )

    scan_df = materialize(
        _scan_by_shingle_chunk(
            texts,
            prefixes_df,
            limit,
            partial(_extract_matches, window=window),
            _MATCHES_SCHEMA,
        )
    )
    occurrences_df = materialize(
        _find_window_occurrences(scan_df.where("token IS NOT NULL"), prefixes_df)
    )
    hit_words_df = occurrences_df.select(
        "key", F.explode(F.sequence("start", F.col("stop") - 1)).alias("word")
    )
    hits_df = hit_words_df.groupBy("key").agg(
        F.sort_array(F.collect_set("word")).alias("hit_words")
    )
    item_lookup_df = item_windows_df.select("window", "item").distinct()
    matched_items_df = lookup_join(
        occurrences_df.select("key", "window").distinct(),
        item_lookup_df,
        ["window"],
        "inner",
    )
    items_by_doc_df = matched_items_df.groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )

    docs_df = scan_df.where("token IS NULL AND scan = 0").select(row_key(), "n_words")
    return docs_df.join(hits_df.join(items_by_doc_df, "key"), "key", "left").selectExpr(
        "key.*",
        "n_words",
        "coalesce(array_size(hit_words), 0L) AS n_hit",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(items, array()) AS items",
    )


def _select_prefix_shingles(shingles_df: DataFrame, percent: int) -> DataFrame:
    """Select each window's rarest shingles, just enough that the rest alone cannot reach the `needed` overlap."""
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    ranked_df = shingles_df.withColumns(
        {"needed": F.expr(f"(shingles * {percent} + 99) DIV 100"), "rank": rank}
    )
    # A shingle with a null count is absent from the corpus. It counts toward the prefix length but needs no lookup.
    return ranked_df.where("rank <= shingles - needed + 1 AND count IS NOT NULL").drop(
        "rank", "count"
    )


def _find_window_occurrences(
    matches_df: DataFrame, prefixes_df: DataFrame
) -> DataFrame:
    """Return each verified occurrence of a `window` in a document, with its `start` and `stop` word offsets."""
    start = F.col("place") - F.col("offset")
    length = F.size("words")
    candidates_df = lookup_join(matches_df, prefixes_df, ["token"], "inner")
    is_in_bounds = (
        (F.col("n_words") >= length)
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )

    def shingle_matches_at(offset: Column) -> Column:
        context_offset = (start - F.col("near_start") + offset).cast("int")
        return F.slice("near", context_offset, F.col("width")) == F.slice(
            "words", offset, F.col("width")
        )

    meets_threshold = F.size(
        F.filter(F.sequence(F.lit(1), "shingles"), shingle_matches_at)
    ) >= F.col("needed")
    verified_df = candidates_df.where(F.when(is_in_bounds, meets_threshold))
    return verified_df.select(
        row_key(), "window", start.alias("start"), (start + length).alias("stop")
    )


def _scan_by_shingle_chunk(
    texts: DataFrame,
    shingles_df: DataFrame,
    limit: int,
    scan_fn: Callable[..., Batches],
    schema: str,
) -> DataFrame:
    """Run `scan_fn` over the texts once per chunk of about `limit` distinct shingles, with the chunk index in `scan`."""
    distinct_shingles_df, shingle_count = materialize_with_count(
        shingles_df.select("token", "width").distinct()
    )
    num_chunks = max(math.ceil(shingle_count / limit), 1)
    scan_dfs = []
    for chunk_index in range(num_chunks):
        chunk_table = distinct_shingles_df.where(
            F.pmod("token", F.lit(num_chunks)) == chunk_index
        ).toArrow()
        broadcast_hashes = texts.sparkSession.sparkContext.broadcast(
            np.unique(chunk_table["token"].to_numpy())
        )
        widths = np.unique(chunk_table["width"].to_numpy()).tolist()
        scan_df = map_batches(
            texts, partial(scan_fn, wanted=broadcast_hashes, widths=widths), schema
        )
        scan_dfs.append(scan_df.withColumn("scan", F.lit(chunk_index)))
    return reduce(DataFrame.union, scan_dfs)


def _extract_windows(
    batches: Batches, window: int, shingle: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        words = Words(batch["text"], ASCII_NON_ALPHANUMERIC)
        window_lengths = np.minimum(words.counts, window)
        widths = np.minimum(window_lengths, shingle)
        for width in np.unique(widths[widths > 0]).tolist():
            hashes = RaggedArray(words.run_hashes(width).view(np.int64), words.offsets)
            item_indices = np.flatnonzero(widths == width)
            window_counts = (
                words.counts[item_indices] - window_lengths[item_indices] + 1
            )
            window_starts = concat_ranges(words.offsets[item_indices], window_counts)
            item_indices = np.repeat(item_indices, window_counts)
            for chunk in bounded_slices(window_lengths[item_indices], _WORDS_PER_BATCH):
                starts = window_starts[chunk]
                lengths = window_lengths[item_indices[chunk]]
                columns = {
                    "item": batch["item"].take(item_indices[chunk]),
                    "words": words.spelled(starts, lengths),
                    "width": np.full(len(starts), width, np.int32),
                    "tokens": hashes.slices(starts, lengths - width + 1).to_lists(),
                }
                yield pa.record_batch(columns)


def _find_matching_shingles(
    words: Words, wanted: pd.Index, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of the shingles in `wanted`, excluding any that cross a text boundary."""
    hashes = words.run_hashes(width).view(np.int64)
    starts = np.flatnonzero(wanted.get_indexer(hashes) >= 0)
    starts = starts[words.text_of(starts) == words.text_of(starts + width - 1)]
    return starts, hashes[starts]


def _count_shingles(
    batches: Batches, wanted: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    hash_index = pd.Index(wanted.value)
    for batch in bounded(batches, "text"):
        words = Words(batch["text"], ASCII_NON_ALPHANUMERIC)
        for width in widths:
            hashes, counts = np.unique(
                _find_matching_shingles(words, hash_index, width)[1], return_counts=True
            )
            yield pa.record_batch({"token": hashes, "count": counts})


def _extract_matches(
    batches: Batches, wanted: Broadcast, widths: list[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one null-token row per document, plus one row per matching shingle with its context words in `near`."""
    hash_index = pd.Index(wanted.value)
    for batch in bounded(batches, "text"):
        words = Words(batch["text"], ASCII_NON_ALPHANUMERIC)
        doc_columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": pa.array(words.counts),
        }
        null_ints = pa.nulls(len(batch), pa.int64())
        null_lists = pa.nulls(len(batch), pa.list_(pa.binary()))
        yield pa.record_batch(
            doc_columns
            | {
                "token": null_ints,
                "place": null_ints,
                "near": null_lists,
                "near_start": null_ints,
            }
        )
        for width in widths:
            shingle_starts, hashes = _find_matching_shingles(words, hash_index, width)
            doc_indices = words.text_of(shingle_starts)
            doc_starts = words.offsets[doc_indices]
            context_starts = np.maximum(shingle_starts - (window - width), doc_starts)
            context_lengths = (
                np.minimum(shingle_starts + window, words.offsets[doc_indices + 1])
                - context_starts
            )
            for chunk in bounded_slices(context_lengths, _WORDS_PER_BATCH):
                match_columns = {
                    "token": hashes[chunk],
                    "place": shingle_starts[chunk] - doc_starts[chunk],
                    "near": words.spelled(
                        context_starts[chunk], context_lengths[chunk]
                    ),
                    "near_start": context_starts[chunk] - doc_starts[chunk],
                }
                yield pa.record_batch(
                    {
                        name: column.take(doc_indices[chunk])
                        for name, column in doc_columns.items()
                    }
                    | match_columns
                )
