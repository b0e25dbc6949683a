"""Word splitting and 64-bit n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from tillstar.llm.kernels.ragged import RaggedArray, byte_windows, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place. The mapping is bijective, so it adds no collisions."""
    for multiplier in _MULTIPLIERS:
        values ^= values >> np.uint64(32)
        values *= multiplier
    values ^= values >> np.uint64(32)
    return values


class Words:
    """Splits each text into non-empty words on the bytes in `separators`, lowercasing ASCII letters.

    Words are indexed across the batch. Text `i` contains words `offsets[i]` up to, but excluding, `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        text = RaggedArray.of_bytes(texts)
        lowercased = text.values.tobytes().lower()
        in_word = np.frombuffer(
            lowercased.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
        is_boundary[text.offsets] = True
        self._text = RaggedArray(np.frombuffer(lowercased, np.uint8), text.offsets)
        self._starts = np.flatnonzero(in_word & is_boundary[:-1])
        self._lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - self._starts
        self.offsets = np.searchsorted(self._starts, text.offsets)
        self.counts = np.diff(self.offsets)
        self._hashes = self._word_hashes()

    def _word_hashes(self) -> np.ndarray:
        u64_windows = byte_windows(self._text.values, "<u8")

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            excess_bits = (
                np.uint64(8) - np.minimum(remaining, np.uint64(8))
            ) << np.uint64(3)
            return mix64(
                (u64_windows[starts] << excess_bits) + remaining * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        extra_blocks = (self._lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_blocks)
        offsets = concat_ranges(np.ones_like(long_words), extra_blocks) * 8
        np.add.at(
            hashes,
            indices,
            hash_blocks(
                self._starts[indices] + offsets, self._lengths[indices] - offsets
            ),
        )
        return hashes

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of `width` words in the batch, including those that cross text boundaries."""
        num_ngrams = max(len(self._hashes) - width + 1, 0)
        hashes = self._hashes[:num_ngrams] + np.uint64(width)
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes ^= self._hashes[offset : offset + num_ngrams]
        return mix64(hashes)

    def shingles(self, width: int) -> RaggedArray:
        """Return the hashes of each text's `width`-word shingles. A text with 1 to `width - 1` words yields one."""
        shingle_counts = np.where(
            self.counts >= width, self.counts - width + 1, self.counts > 0
        )
        shingle_hashes = np.zeros(len(self._hashes), np.uint64)
        ngram_hashes = self.run_hashes(width)
        shingle_hashes[: len(ngram_hashes)] = ngram_hashes
        for word_count in np.unique(
            self.counts[(self.counts > 0) & (self.counts < width)]
        ):
            starts = self.offsets[:-1][self.counts == word_count]
            hashes = np.full(len(starts), word_count, np.uint64)
            for offset in range(word_count):
                hashes = mix64(hashes + self._hashes[starts + offset])
            shingle_hashes[starts] = hashes
        return RaggedArray(shingle_hashes, self.offsets).slices(
            self.offsets[:-1], shingle_counts
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spelled(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the words in each (start, count) span as a list of byte strings."""
        word_indices = RaggedArray.of_lengths(concat_ranges(starts, counts), counts)
        word_bytes = self._text.slices(
            self._starts[word_indices.values], self._lengths[word_indices.values]
        )
        return pa.ListArray.from_arrays(
            pa.array(word_indices.offsets, pa.int32()), word_bytes.to_binary()
        )
