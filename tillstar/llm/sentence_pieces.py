"""Column functions for SentencePiece encoding and decoding. Both run map-side, without a shuffle.

Pieces are matched using a suffix array over each batch (see `kernels.piece_lattice`). The IDs match those produced by
the `sentencepiece` library.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.jobs import map_column
from tillstar.llm.kernels.ragged import RaggedArray, bounded_slices
from tillstar.llm.piece_model import PieceModel

# Encoding uses tens of bytes of memory per byte of text.
_CHUNK_BYTES = 1 << 20


def encode(text: Column | str, model_file: str) -> Column:
    """Encode a text column as piece IDs, without BOS or EOS tokens.

    Null input returns null, and an empty string returns an empty array. Invalid UTF-8 is replaced with U+FFFD.
    Encoding is deterministic and never truncates. Score ties go to the leftmost merge (BPE) or the longer final piece
    (unigram). Other columns are unaffected, and empty DataFrames are supported.
    """
    text = F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )
    return map_column(
        text,
        partial(_encode_batch, model=_load_broadcast_model(model_file)),
        "array<int>",
    )


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode a column of piece IDs to the normalized form of the original text.

    Null input returns null. Control pieces are skipped, null or out-of-vocabulary IDs decode as the unknown piece, and
    byte pieces that form invalid UTF-8 become U+FFFD. As in the library, a `▁` in the original decodes as a space.
    """
    decoded = map_column(
        ids, partial(_decode_batch, model=_load_broadcast_model(model_file)), "binary"
    )
    return F.make_valid_utf8(decoded.cast("string"))


def encode_with_round_trip_check(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Encode the text and add or replace `n_pieces`, `ids` and `round_trip` (true if `decode` restores the text).

    Encoding and decoding run in one pass, so the IDs are sent to the JVM only once. All three columns are null for
    null text.
    """
    text = F.make_valid_utf8(F.col(text_column).cast("string"))
    result = map_column(
        text,
        partial(_checked, model=_load_broadcast_model(model_file)),
        "ids array<int>, round_trip boolean",
    )
    encoded_docs = docs.select(F.struct("*").alias("row"), result.alias("found"))
    row = F.col("row").withField("n_pieces", F.array_size("found.ids"))
    row = row.withField("ids", F.col("found.ids")).withField(
        "round_trip", F.col("found.round_trip")
    )
    return encoded_docs.select(row.alias("row")).select("row.*")


def _load_broadcast_model(model_file: str) -> Broadcast:
    return _broadcast_model(SparkSession.active(), Path(model_file).read_bytes())


@lru_cache(maxsize=4)
def _broadcast_model(spark: SparkSession, content: bytes) -> Broadcast:
    """Parse and broadcast the model. Its size scales with the vocabulary (about 300 bytes per piece), not the data."""
    return spark.sparkContext.broadcast(PieceModel(content))


def _encode_batch(texts: pa.Array, model: Broadcast) -> pa.Array:
    ids = pa.concat_arrays(
        [
            model.value.encode(chunk).to_lists()
            for chunk in _iter_chunks(texts, pc.binary_length(texts))
        ]
    )
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())


def _decode_batch(lists: pa.Array, model: Broadcast) -> pa.Array:
    texts = []
    for chunk in _iter_chunks(
        lists, pc.multiply(pc.list_value_length(lists).cast(pa.int64()), 4)
    ):
        lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
        texts.append(
            model.value.decode(
                RaggedArray.of_lengths(
                    chunk.flatten().fill_null(-1).to_numpy(), lengths
                )
            )
        )
    return pc.if_else(lists.is_null(), None, pa.concat_arrays(texts))


def _checked(texts: pa.Array, model: Broadcast) -> pa.Array:
    results = []
    for chunk in _iter_chunks(texts, pc.binary_length(texts)):
        ids = _encode_batch(chunk, model)
        round_trip_ok = pc.equal(_decode_batch(ids, model), chunk.cast(pa.binary()))
        results.append(
            pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])
        )
    return pa.concat_arrays(results)


def _iter_chunks(column: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    for chunk_slice in list(
        bounded_slices(sizes.fill_null(0).to_numpy(), _CHUNK_BYTES)
    ) or [slice(0)]:
        yield column[chunk_slice]
