"""Test that the suffix-array tokenizer encodes and decodes like `sentencepiece` for both unigram and BPE models."""

import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import documents, generate_text
from tillstar.llm import queries
from tillstar.llm.piece_model import PieceType, PieceModel
from tillstar.llm.sentence_pieces import decode, encode, encode_with_round_trip_check

EDGE_CASE_TEXTS = ["", " ", "  two  spaces ", "tab\tand\r\nline\0", "<s> <0x41> <unk>"]
EDGE_CASE_TEXTS += [" " * 37 + "x", "=" * 101, "a" * 3_000]
EDGE_CASE_TEXTS += [
    "日本語のテキスト😀𒀱",
    "Ünïcödé e\u0301 ﬁ \ufeff\ufffd",
    "1234.56 international\u00a0words",
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel(Path(model_file).read_bytes())


def build_model_proto(
    scores: dict[str, float], model_type: int, piece_type: int = PieceType.NORMAL
) -> bytes:
    """Build a serialized SentencePiece model with the given pieces and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        *((*entry, piece_type) for entry in scores.items()),
    ]
    pieces = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )


def assert_matches_library(
    model: PieceModel, library: SentencePieceProcessor, texts: list[str]
) -> None:
    actual = model.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert actual.to_lists().to_pylist() == expected
    assert [text.decode() for text in model.decode(actual).to_pylist()] == [
        library.decode(ids) or "" for ids in expected
    ]


def test_edge_case_texts_match_library(model, library):
    assert_matches_library(model, library, EDGE_CASE_TEXTS)


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.text(" -=.aeinst\n", max_size=80), max_size=6
    )
)
def test_arbitrary_texts_match_library(model, library, texts):
    assert_matches_library(model, library, texts)


@pytest.mark.parametrize("model_type", [1, 2])
@settings(max_examples=80, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), max_size=25
    ),
    texts=st.lists(st.text("aabbéè ", max_size=40), max_size=5),
)
def test_arbitrary_vocabulary_with_tied_scores_matches_library(
    model_type, scores, texts
):
    model_proto = build_model_proto(scores | {"▁": -2, "▁a": -3}, model_type)
    assert_matches_library(
        PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto), texts
    )


def test_rejects_unsupported_model():
    with pytest.raises(ValueError):
        PieceModel(build_model_proto({"ab": 0}, 2, PieceType.USER_DEFINED))


def test_round_trip_check_handles_edge_case_rows(spark, model_file, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b", "twice", "twice", generate_text("long", 80_000)]
    docs = documents(spark, [(None, None), *enumerate(texts)])
    encoded_df = encode_with_round_trip_check(docs, model_file)
    assert encoded_df.columns == [*docs.columns, "n_pieces", "ids", "round_trip"]
    actual = collect_tuples(
        encoded_df.select(
            "doc_id",
            "ids",
            "round_trip",
            decode(encode("text", model_file), model_file),
        )
    )
    expected = [
        (n, library.encode(text), "▁" not in text, text.replace("▁", " "))
        for n, text in enumerate(texts)
    ]
    assert sorted(actual, key=lambda row: (row[0] is None, row[0])) == [
        *expected,
        (None, None, None, None),
    ]


def test_decode_handles_special_and_invalid_ids(spark, model_file, library):
    word_ids = library.encode("word")
    id_lists = [
        [1, *word_ids, 2],
        [*word_ids, None, -5, 10**6],
        [library.piece_to_id("<0xFF>")],
        [],
    ]
    encoded_df = documents(spark, enumerate(id_lists), "doc_id long, ids array<long>")
    decoded_df = encoded_df.select("doc_id", decode("ids", model_file))
    assert dict(collect_tuples(decoded_df)) == dict(
        enumerate(["word", "word" + " ⁇ " * 3, "\ufffd", ""])
    )


def test_handles_empty_input(spark, model_file):
    assert not encode_with_round_trip_check(documents(spark, []), model_file).collect()


def test_query_matches_library(spark, generated_dir, library):
    docs = pq.read_table(f"{generated_dir}/documents.parquet").sort_by("doc_id")
    actual = (
        queries.sentence_piece_ids(spark, generated_dir).toArrow().sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == library.encode(docs["text"].to_pylist())
    assert all(actual["round_trip"].to_pylist())
