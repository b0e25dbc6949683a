"""Build shingle sets for a corpus, pruning those that cannot reach the similarity threshold.

A document can reach a Jaccard similarity of `t` only if at least a fraction `t` of its shingles also occur in other
documents, which rules out most documents. This filter shuffles about five bytes per shingle, because shingles are
packed as truncated hashes. Hash collisions can only produce extra candidates.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.jobs import (
    Batches,
    bounded,
    map_batches,
    stored_result,
    rebatch_by_key,
)
from tillstar.llm.kernels.ragged import RaggedArray, run_start_mask, stable_argsort
from tillstar.llm.kernels.words import WHITESPACE, Words, mix64
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize

_TEXT_BYTES_PER_BUCKET = 6 << 20
_BLOCK_BYTES = 1 << 20
# Sentinel owner for a shingle shared by several texts in a batch, so even a hot shingle is shuffled once per batch.
_NO_OWNER = np.iinfo(np.int64).min

# A message packs `owners` with one 32-bit value each: either a shingle fingerprint or a count of shared shingles.
_MESSAGE_SCHEMA = "bucket int, are_counts boolean, owners binary, values binary"


@stored_result
def shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the key columns and distinct shingle count (`n_shingles`) for each row from `select_keyed_texts`.

    Candidates that may reach `percent` similarity with another row also get their sorted shingle hashes as `tokens`,
    and a `digest` of those hashes.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    # Counts are summed across rows with the same ID, which can only produce extra candidates.
    docs = texts.withColumn("owner", F.coalesce("doc_id", "text_hash"))
    shared_counts = materialize(
        _count_shared_shingles(docs.select("owner", "text"), width)
    )
    # Nearly every document has a count, so never broadcast the counts. A shuffle hash join avoids sorting the texts.
    joined = (
        docs.join(shared_counts.hint("shuffle_hash"), "owner", "left")
        .fillna({"shared": 0})
        .drop("owner")
    )
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, tokens array<long>"
    return map_batches(
        joined, partial(_build_shingle_sets, width=width, percent=percent), schema
    )


def _count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return an upper bound, per `owner`, on the number of shingles `shared` with other rows."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets = num_partitions * math.ceil(
        text_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions
    )

    def shuffle_by_bucket(messages: DataFrame) -> DataFrame:
        return messages.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    shingles = map_batches(
        docs, partial(_bucket_shingles, width=width, buckets=buckets), _MESSAGE_SCHEMA
    )
    counts = map_batches(
        shuffle_by_bucket(shingles),
        partial(_count_hash_matches, buckets=buckets),
        _MESSAGE_SCHEMA,
    )
    return map_batches(
        shuffle_by_bucket(counts), _sum_counts, "owner long, shared long"
    )


def _bucket_shingles(
    batches: Batches, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        shingles = Words(batch["text"], WHITESPACE).shingles(width)
        hashes = shingles.values
        rows = shingles.rows
        owners = batch["owner"].to_numpy()
        order = np.argsort(hashes)
        is_run_start = run_start_mask(hashes[order])
        sorted_rows = rows[order]
        shingle_ids = np.cumsum(is_run_start)
        in_multiple_rows = np.zeros(len(hashes) + 1, bool)
        in_multiple_rows[shingle_ids[run_start_mask(sorted_rows) & ~is_run_start]] = (
            True
        )
        emit_mask, is_shared = np.zeros((2, len(hashes)), bool)
        emit_mask[order[is_run_start]] = is_shared[
            order[in_multiple_rows[shingle_ids]]
        ] = True

        # The upper 32 bits of the hash select the bucket, and the lower 32 bits are the fingerprint.
        bucket_ids = (hashes[emit_mask] >> np.uint64(32)) * np.uint64(
            buckets
        ) >> np.uint64(32)
        yield _pack_messages(
            bucket_ids,
            np.where(is_shared, _NO_OWNER, owners[rows])[emit_mask],
            hashes[emit_mask],
            are_counts=False,
        )
        yield _build_count_messages(owners[rows[is_shared]], buckets)


def _count_hash_matches(batches: Batches, buckets: int) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "bucket", "values", _BLOCK_BYTES):
        yield block.filter(block["are_counts"])
        bucket_ids, owners, fingerprints = _unpack_messages(
            block.filter(pc.invert(block["are_counts"]))
        )
        shingle_keys = bucket_ids << 32 | fingerprints
        order = np.argsort(shingle_keys)
        is_run_start = run_start_mask(shingle_keys[order])
        matched_owners = owners[order[~(is_run_start & np.roll(is_run_start, -1))]]
        yield _build_count_messages(
            matched_owners[matched_owners != _NO_OWNER], buckets
        )


def _sum_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "bucket", "values", _BLOCK_BYTES):
        _, owners, counts = _unpack_messages(block)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        yield pa.record_batch(
            {
                "owner": owners,
                "shared": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )


def _build_count_messages(owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Count the occurrences of each owner and pack the counts into messages bucketed by owner hash."""
    owners, counts = np.unique(owners, return_counts=True)
    return _pack_messages(
        mix64(owners.astype(np.uint64)) % np.uint64(buckets),
        owners,
        counts,
        are_counts=True,
    )


def _pack_messages(
    bucket_ids: np.ndarray, owners: np.ndarray, values: np.ndarray, are_counts: bool
) -> pa.RecordBatch:
    order = stable_argsort(bucket_ids)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    columns = {
        "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
        "are_counts": np.full(len(bucket_starts), are_counts),
        "owners": RaggedArray(owners[order], offsets).to_binary(),
        "values": RaggedArray(values.astype(np.uint32)[order], offsets).to_binary(),
    }
    return pa.record_batch(columns)


def _unpack_messages(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of bucket IDs, owners and values."""
    owners = RaggedArray.of_bytes(messages["owners"])
    values = RaggedArray.of_bytes(messages["values"])
    bucket_ids = np.repeat(
        messages["bucket"].to_numpy().astype(np.int64), values.lengths // 4
    )
    return bucket_ids, owners.values.view(np.int64), values.values.view(np.uint32)


def _build_shingle_sets(
    batches: Batches, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        sizes, digests, token_sets = [], [], []
        for hashes, shared_count in zip(
            Words(batch["text"], WHITESPACE).shingles(width),
            batch["shared"].to_pylist(),
        ):
            hashes = np.sort(hashes.view(np.int64))
            tokens = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            is_candidate = 0 < percent * len(tokens) <= 100 * shared_count
            sizes.append(len(tokens))
            digests.append(
                hashlib.blake2b(tokens, digest_size=16).digest()
                if is_candidate
                else None
            )
            token_sets.append(tokens if is_candidate else None)
        columns = {
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(token_sets, pa.list_(pa.int64())),
        }
        keys = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
        yield pa.record_batch(
            keys | {"n_shingles": pa.array(sizes, pa.int64())} | columns
        )
