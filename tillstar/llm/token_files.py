"""Write and read a tokenized corpus, with token IDs bit-packed to the minimum width for the vocabulary.

Texts are range-partitioned by document ID, which is the only shuffle. Each task tokenizes its partition and streams
it to files. The manifest records each file's global token offset, so the files can be read as one sequence.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.file_sets import FileSet
from tillstar.llm.jobs import (
    BATCH_BYTES,
    Batches,
    bounded,
    select_keyed_texts,
    map_batches,
    stored_result,
)
from tillstar.llm.kernels.bit_packing import min_bit_width, packed_size
from tillstar.llm.kernels.ragged import RaggedArray, bounded_slices
from tillstar.llm.kernels.word_cache import WordCache
from tillstar.llm.token_format import TokenReader, TokenWriter
from tillstar.operators.joins import repartition_for_fanout
from tillstar.operators.ranking import with_running_totals

_IDS_PER_BATCH = 1 << 20
# Limit the input per call, since the tokenizer holds over 100 bytes per token until it returns.
_BYTES_PER_CALL = 64 << 10

_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long, bits int, last_doc_id long, task int, part int"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text using a `tokenizers` file, append `end_id`, and write the tokens in document ID order.

    Returns the manifest, with one row per `file`: `start` (global token offset), `n_tokens`, `n_docs`, `n_bytes`,
    `bits` and `last_doc_id`. Files roll over at about `file_bytes`. Set `by_word` if the tokenizer splits on ASCII
    whitespace and discards it. Each distinct word is then encoded only once, which is several times faster.

    Null text is treated as empty and produces only `end_id`. Documents are never truncated or split across files,
    and duplicate rows are kept. Null document IDs sort first, and ties are broken by a hash of the text. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    files = FileSet.create(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    write_partition = partial(
        _write_range,
        files=files,
        definition=spark.sparkContext.broadcast(tokenizer.to_str()),
        by_word=by_word,
        end_id=end_id,
        bits=min_bit_width(max(end_id, *tokenizer.get_vocab().values()) + 1),
        file_bytes=file_bytes,
    )
    file_stats = _write_sorted_texts(
        select_keyed_texts(docs, id_column, text_column), write_partition
    )
    manifest = with_running_totals(
        file_stats, [], ["task", "part"], stop=F.col("n_tokens")
    )
    columns = [
        "file",
        "stop - n_tokens AS start",
        "n_tokens",
        "n_docs",
        "n_bytes",
        "bits",
        "last_doc_id",
    ]
    return files.commit(manifest.selectExpr(*columns))


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    With `as_bytes`, `ids` is a single binary value of little-endian unsigned 32-bit integers, which NumPy and tensor
    libraries can read without copying.
    """
    files = FileSet.existing(spark, folder)
    manifest = repartition_for_fanout(
        files.manifest(spark).select("file", "start"), "file"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        manifest, partial(_read_files, files=files, as_bytes=as_bytes), schema
    )


@stored_result
def _write_sorted_texts(
    texts: DataFrame, task: Callable[[Batches], Batches]
) -> DataFrame:
    sort_keys = ["doc_id", "text_hash"]
    return map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        task,
        _MANIFEST_SCHEMA,
    )


def _write_range(
    batches: Batches,
    files: FileSet,
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    bits: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batches = bounded(batches, "text", min(BATCH_BYTES, file_bytes))
    for part, first_batch in enumerate(batches):
        file_name = f"tokens-{partition_id:07d}-{part:05d}.bin"
        with files.writing(file_name) as stream:
            writer = TokenWriter(stream, bits)
            for batch in chain([first_batch], batches):
                ids = _get_encoder(definition.value, by_word)(
                    batch["text"].fill_null("")
                )
                terminated_ids = RaggedArray.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                writer.append(batch["doc_id"], terminated_ids)
                if (
                    packed_size(writer.tokens, bits) + 16 * writer.documents
                    >= file_bytes
                ):
                    break
            writer.finish()
        stats = {
            "file": [file_name],
            "n_docs": [writer.documents],
            "n_tokens": [writer.tokens],
            "n_bytes": [writer.size],
        }
        metadata = {"bits": np.int32([bits]), "last_doc_id": batch["doc_id"][-1:]}
        yield pa.record_batch(
            stats
            | metadata
            | {"task": np.int32([partition_id]), "part": np.int32([part])}
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], RaggedArray]:
    """Return a function mapping texts to token IDs. Each Python worker reuses it, and its word cache, across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    if not by_word:
        return partial(_encode_texts, tokenizer)
    cache = WordCache(partial(_encode_words, tokenizer))

    def encode(texts: pa.Array) -> RaggedArray:
        words = pc.ascii_split_whitespace(texts)
        return cache.encode(words.values, words.offsets.to_numpy())

    return encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [
        np.int32(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in _decode_strings(texts)
    ]
    return RaggedArray.of_lengths(
        np.concatenate(ids), [len(token_ids) for token_ids in ids]
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    encoded_chunks = []
    for chunk in bounded_slices(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL):
        encoding = tokenizer.encode(
            _decode_strings(words[chunk]),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        lengths = np.bincount(
            np.int32(encoding.word_ids), minlength=chunk.stop - chunk.start
        )
        encoded_chunks.append(RaggedArray.of_lengths(np.int32(encoding.ids), lengths))
    return RaggedArray.concatenate(encoded_chunks)


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def _read_files(
    batches: Batches, files: FileSet, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.reading(manifest_entry["file"]) as file:
            reader = TokenReader(file)
            for doc_slice in bounded_slices(np.diff(reader.offsets), _IDS_PER_BATCH):
                ids = reader.documents(doc_slice.start, doc_slice.stop)
                columns = {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": manifest_entry["start"] + reader.offsets[doc_slice],
                    "n_tokens": ids.lengths,
                    "ids": (
                        ids.to_binary()
                        if as_bytes
                        else ids.to_lists().cast(pa.list_(pa.int32()))
                    ),
                }
                yield pa.record_batch(columns)
