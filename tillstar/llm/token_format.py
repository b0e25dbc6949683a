"""Binary format for token files. Training data loaders can use `TokenReader` without Spark.

    magic | blocks of bit-packed token IDs | block offsets | document IDs | document end offsets | footer

Every block except the last holds the same number of tokens, so a token's block index and bit offset can be computed
from its position, and the block offset table locates the block. The three tables hold little-endian 64-bit integers.
A document's end offset is the cumulative token count through that document. Documents with a null ID come first,
and the footer stores their count.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tillstar.llm.kernels.bit_packing import LANES, pack, packed_size, unpack
from tillstar.llm.kernels.ragged import RaggedArray

BLOCK_IDS = 1 << 17

_MAGIC = b"TILLTOK1"
# Fields: bits per token, tokens per block, block count, document count, null ID count, tables offset, magic bytes.
_FOOTER = struct.Struct("<6q8s")


class TokenWriter:
    """Streaming writer for token files. Buffers less than one block of token IDs, plus 16 bytes per document."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self.documents = self.tokens = self.size = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._block_offsets = []
        self._doc_ids = []
        self._ends = []
        self._without_id = 0
        self._write(_MAGIC)

    def append(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._ends.append(self.tokens + token_ids.offsets[1:])
        self._without_id += doc_ids.null_count
        self.documents += len(token_ids)
        self.tokens += len(token_ids.values)
        self._waiting = np.concatenate([self._waiting, token_ids.values])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        tables_offset = self.size
        for values in (self._block_offsets, *self._doc_ids, *self._ends):
            self._write(np.asarray(values, "<i8").tobytes())
        counts = len(self._block_offsets), self.documents, self._without_id
        self._write(
            _FOOTER.pack(self._bits, self._block_ids, *counts, tables_offset, _MAGIC)
        )

    def _write_block(self) -> None:
        self._block_offsets.append(self.size)
        self._write(pack(self._waiting[: self._block_ids], self._bits))
        self._waiting = self._waiting[self._block_ids :]

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self.size += len(content)


class TokenReader:
    """Random-access reader for an open token file. Document `i` spans positions `[offsets[i], offsets[i + 1])`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        size = file.seek(0, 2)
        footer = self._read(max(size - _FOOTER.size, 0), _FOOTER.size)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("This is not a whole token file")
        self.bits, self._block_ids, n_blocks, n_docs, n_null_ids, tables_offset, _ = (
            _FOOTER.unpack(footer)
        )
        tables = np.frombuffer(
            self._read(tables_offset, 8 * (n_blocks + 2 * n_docs)), "<i8"
        )
        self._block_offsets, doc_ids, end_offsets = np.split(
            tables, [n_blocks, n_blocks + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self.offsets = np.append(0, end_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions `[start, stop)`, reading up to seven extra IDs for alignment."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The file has no IDs from {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block, index_in_block = divmod(start, self._block_ids)
            count = min(stop - start, self._block_ids - index_in_block)
            n_leading = index_in_block % LANES
            offset = int(self._block_offsets[block]) + packed_size(
                index_in_block - n_leading, self.bits
            )
            packed = self._read(offset, packed_size(n_leading + count, self.bits))
            chunks.append(unpack(packed, self.bits, n_leading + count)[n_leading:])
            start += count
        return np.concatenate(chunks)

    def documents(self, start: int, stop: int) -> RaggedArray:
        """Return the token IDs of each document in the index range `[start, stop)`."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(
            self.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
