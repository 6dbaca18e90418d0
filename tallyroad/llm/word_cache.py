"""A word-level cache that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyroad.llm.arrays import to_binary_array, to_byte_buffer, python_values

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 650_000

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_BYTES = [
    int.from_bytes(chr(space).encode()) for space in _MULTIBYTE_SPACES
]

Encoded = tuple[np.ndarray, np.ndarray]


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace, and return the words and per-text offsets.

    Splits where ASCII whitespace follows non-whitespace, and where a comma or period follows a-z.
    Common split patterns end a pre-token at these positions regardless of the surrounding text.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_lowercase[:-1]
    )

    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    prev_bytes = sum(
        data[np.maximum(after_multibyte - lag, 0)].astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[after_multibyte] = ~(
        np.isin(prev_bytes, _MULTIBYTE_SPACE_BYTES)
        | np.isin(prev_bytes & 0xFFFF, _MULTIBYTE_SPACE_BYTES)
    )

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Both ``encode`` and ``encode_words`` take a batch of strings and return concatenated token ids
    with per-string offsets.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Encoded],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        words, offsets = pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = pa.array(
            self._look_up(python_values(dict_encoded.dictionary)), pa.large_binary()
        )
        data, word_offsets = to_byte_buffer(ids_by_word.take(dict_encoded.indices))
        return data.view(TOKEN_DTYPE), word_offsets[offsets] // TOKEN_DTYPE.itemsize

    def _look_up(
        self, words: list[bytes], max_cached_word_bytes: int = 40
    ) -> list[bytes]:
        results = list(map(self._known.get, words))
        miss_indices = [idx for idx, ids in enumerate(results) if ids is None]
        if not miss_indices:
            return results
        if len(self._known) + len(miss_indices) > self._capacity:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        ids, offsets = self._encode_words([words[idx].decode() for idx in miss_indices])
        for idx, encoded_word in zip(
            miss_indices,
            python_values(to_binary_array(ids.astype(TOKEN_DTYPE), offsets)),
        ):
            results[idx] = encoded_word
            if len(words[idx]) <= max_cached_word_bytes:
                self._known[words[idx]] = encoded_word
        return results
