"""Tests that bit-packed token files round-trip token IDs in document order and support random access."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import documents, generate_text
from tillstar.llm import queries
from tillstar.llm.kernels.bit_packing import min_bit_width, pack, unpack
from tillstar.llm.kernels.ragged import RaggedArray
from tillstar.llm.kernels.word_cache import WordCache
from tillstar.llm.token_files import read_tokens, write_tokens
from tillstar.llm.token_format import TokenReader, TokenWriter

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  THE end,\r\nisn't it? 12345 ΟΔΟΣ İ e\u0301 \u0301x a\u00a0b\u2003c\x1fd\x85e\0f 😀",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|>.",
    "word. word, word.. word.) word.'s x'. é, 1.5, a.b A,\u0301 'S. Word.\u00a0 Word",
    "a" * 20_000,
    generate_text("long", 40_000),
]


def test_min_bit_width():
    assert [
        min_bit_width(size) for size in (1, 2, 3, 256, 257, 32_000, 49_408, 100_000)
    ] == [1, 1, 2, 8, 9, 15, 16, 17]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_values_contiguously(bits):
    for count in (0, 1, 7, 8, 29):
        values = np.random.default_rng(count).integers(0, 1 << bits, count)
        packed_int = sum(
            int(value) << index * bits for index, value in enumerate(values)
        )
        assert pack(values, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack(pack(values, bits), bits, count).tolist() == values.tolist()
    with pytest.raises(ValueError):
        pack(np.array([1 << bits]), bits)


def test_reader_supports_arbitrary_token_ranges():
    values = np.random.default_rng(0).integers(0, 1 << 13, 50)
    stream = io.BytesIO()
    writer = TokenWriter(stream, 13, block_ids=11)
    writer.append(
        pa.array([None, 4], pa.int64()), RaggedArray.of_lengths(values[:30], [30, 0])
    )
    writer.append(pa.array([9]), RaggedArray.of_lengths(values[30:], [20]))
    writer.finish()
    reader = TokenReader(stream)
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [None, 4, 9],
        [0, 30, 30, 50],
    )
    for stop in range(51):
        assert all(
            np.array_equal(reader.ids(start, stop), values[start:stop])
            for start in range(stop + 1)
        )
    with pytest.raises(ValueError):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(lambda words: RaggedArray.of_bytes(words), max_bytes=300)
    for seed in range(20):
        words = generate_text(seed % 3, 12).split() + generate_text(seed, 12).split()
        encoded = cache.encode(pa.array(words), np.array([0, 5, 24]))
        assert [bytes(ids.tolist()).decode() for ids in encoded] == [
            "".join(words[:5]),
            "".join(words[5:]),
        ]


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((-i, generate_text(i, 60)) for i in range(1, 60)),
    ]
    rows += [(None, "no ID"), (None, None), (3, "the same ID"), rows[4]]
    tokenizer_path = queries.resolve_tokenizer_path(name)
    output_dir = str(tmp_path / "my [tokens]")
    manifest = write_tokens(
        documents(spark, rows),
        output_dir,
        tokenizer_path,
        70_000,
        by_word,
        file_bytes=4_000,
    ).collect()
    actual = read_tokens(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000)
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert len(manifest) > 5 and {entry.bits for entry in manifest} == {17}
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, tokenizer_path, 2)


def test_handles_empty_input(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    assert write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path, 2
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_query_matches_tokenizer(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    encodings = [
        tokenizer.encode(text, add_special_tokens=False)
        for text in docs["text"].to_pylist()
    ]
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    sizes = [len(doc_tokens) for doc_tokens in token_ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(sizes, initial=0),
        sizes,
        map(zlib.crc32, token_ids),
    )
    assert sorted(
        collect_tuples(queries.packed_token_ids(spark, str(data_root / "sf0.001")))
    ) == list(expected)
