"""SentencePiece model parsing, with batch encoding and decoding."""

import struct
from collections import defaultdict
from enum import IntEnum

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillstar.llm.kernels.piece_lattice import Lattice
from tillstar.llm.kernels.ragged import RaggedArray, byte_windows
from tillstar.llm.kernels.word_cache import WordCache

_SPACE_SYMBOL = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in that order.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4
_UNIGRAM, _MERGES = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class PieceModel:
    """A unigram or BPE model without user-defined or unused pieces, whose pieces carry the space in front."""

    def __init__(self, model_proto: bytes):
        model = _parse_message(model_proto)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_parse_singular_fields(entry) for entry in model[_PIECES]]
        vocab = [entry[_SPELLING].decode() for entry in entries]
        piece_types = np.array(
            [entry.get(_KIND, PieceType.NORMAL) for entry in entries]
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type > _MERGES
            or trainer.get(_SPACE_AS_SUFFIX)
            or {PieceType.USER_DEFINED, PieceType.UNUSED} & set(piece_types)
        ):
            raise ValueError(f"Only this is supported: {PieceModel.__doc__}")

        self._content = model_proto
        self._unknown_id = int(np.flatnonzero(piece_types == PieceType.UNKNOWN)[0])
        self._is_control = piece_types == PieceType.CONTROL
        self._byte_ids = np.int32(
            sorted(np.flatnonzero(piece_types == PieceType.BYTE), key=vocab.__getitem__)
        )

        normal_ids = np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
        pieces = [vocab[index] for index in normal_ids]
        scores = [
            struct.unpack("<f", entries[index].get(_SCORE, bytes(4)))[0]
            for index in normal_ids
        ]
        # BPE merges start from single characters, including those that only occur inside longer pieces.
        oov_chars = (
            sorted(set("".join(pieces)) - set(pieces)) if model_type == _MERGES else []
        )
        self._lattice = Lattice(
            pieces, oov_chars, np.float32(scores), by_merges=model_type == _MERGES
        )
        self._piece_ids = np.int32([*normal_ids, self._unknown_id])
        self._is_cut = _build_boundary_table(pieces)

        unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _decode_piece(piece, piece_type, unk_surface)
            for piece, piece_type in zip(vocab, piece_types)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        strip_leading_space = normalizer.get(_DUMMY_PREFIX, True) or normalizer.get(
            _REMOVE_EXTRA_SPACES, True
        )
        self._leads_with_space = np.array(
            [strip_leading_space and piece[:1] == _SPACE_SYMBOL for piece in vocab],
            bool,
        )
        self._normalizer = self._words = None

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as piece IDs. The `sentencepiece` library is used only for character normalization."""
        if self._words is None:
            self._normalizer = SentencePieceProcessor(model_proto=self._content)
            self._words = WordCache(self._encode_words, 16 << 20)
        raw = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        normalized = RaggedArray.of_bytes(
            pa.array(map(self._normalizer.normalize, raw), pa.large_binary())
        )

        is_boundary = np.ones(len(normalized.values) + 1, bool)
        is_boundary[1:] = self._is_cut[byte_windows(normalized.values, "<u2")]
        is_boundary[normalized.offsets] = True
        words = RaggedArray(normalized.values, np.flatnonzero(is_boundary))
        ids = self._words.encode(
            words.to_binary(), np.searchsorted(words.offsets, normalized.offsets)
        )
        if len(self._byte_ids):
            return ids
        is_unknown = ids.values == self._unknown_id
        rows = ids.rows
        return ids.where(
            ~np.append(
                False, is_unknown[1:] & is_unknown[:-1] & (rows[1:] == rows[:-1])
            )[: len(rows)]
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        pieces, unknown_bytes = self._lattice.cut(words)
        ids = self._piece_ids[pieces.values]
        if not len(self._byte_ids):
            return RaggedArray(ids, pieces.offsets)
        counts = np.ones(len(ids), np.int64)
        counts[ids == self._unknown_id] = unknown_bytes.lengths
        expanded_ids = RaggedArray.of_lengths(np.repeat(ids, counts), counts)
        expanded_ids.values[expanded_ids.values == self._unknown_id] = self._byte_ids[
            unknown_bytes.values
        ]
        return RaggedArray(expanded_ids.values, expanded_ids.offsets[pieces.offsets])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each ID sequence to bytes. Out-of-vocabulary IDs are treated as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._is_control))
        ids = RaggedArray(np.where(in_vocab, ids.values, self._unknown_id), ids.offsets)
        ids = ids.where(~self._is_control[ids.values])
        surfaces = RaggedArray.of_bytes(self._surfaces.take(ids.values))
        row_starts = ids.offsets[:-1][ids.lengths > 0]
        keep_mask = np.ones(len(surfaces.values), bool)
        keep_mask[
            surfaces.offsets[row_starts[self._leads_with_space[ids.values[row_starts]]]]
        ] = False
        return (
            RaggedArray(surfaces.values, surfaces.offsets[ids.offsets])
            .where(keep_mask)
            .to_binary()
        )


def _build_boundary_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table, indexed by little-endian byte pair, of character boundaries that no piece spans.

    Every lattice path passes through these boundaries, so the *words* between them can be encoded independently
    and cached.
    """
    is_boundary = np.arange(1 << 16) >> 8 & 0xC0 != 0x80
    piece_bytes = RaggedArray.of_bytes(pa.array(pieces, pa.string()))
    pairs = RaggedArray(byte_windows(piece_bytes.values, "<u2"), piece_bytes.offsets)
    is_boundary[
        pairs.slices(piece_bytes.offsets[:-1], piece_bytes.lengths - 1).values
    ] = False
    return is_boundary


def _decode_piece(piece: str, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == PieceType.BYTE:
        return bytes.fromhex(piece[3:-1])
    return (
        unk_surface
        if piece_type == PieceType.UNKNOWN
        else piece.replace(_SPACE_SYMBOL, " ").encode()
    )


def _parse_message(data: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into a list of values per field number. Fixed-width numbers are left as bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(data: bytes) -> dict[int, int | bytes]:
    return {field: values[-1] for field, values in _parse_message(data).items()}


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1
