"""Caches token IDs per distinct word, since most words in natural text repeat and tokenizing each one is slow."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.kernels.ragged import RaggedArray


class WordCache:
    """Least-frequently-used (LFU) cache of per-word `encode` results, limited to approximately `max_bytes`."""

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], max_bytes: int = 64 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray.of_lengths(np.empty(0, np.int32), [])
        self._uses = np.empty(0, np.int32)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> RaggedArray:
        """Return the token IDs of each text, where text `i` is `words[text_offsets[i]:text_offsets[i + 1]]`."""
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(ids_per_word.values, ids_per_word.offsets[text_offsets])

    def _ids_of(self, unique_words: pa.Array) -> RaggedArray:
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._max_bytes
        ):
            self._forget_rare_half()
        # Build the hash table on the small batch and probe with the cached words, so it fits in the CPU cache.
        batch_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = unique_words.take(misses)
            ids = RaggedArray.concatenate([self._ids, self._encode(new_words)])
            use_counts = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
            self._words, self._ids, self._uses = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                use_counts,
            )
        return self._ids.take(cache_indices)

    def _forget_rare_half(self) -> None:
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )
