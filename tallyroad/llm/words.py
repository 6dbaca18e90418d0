"""Vectorized word splitting. A word is a run of characters other than space and U+0009 to U+000D."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyroad.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    python_values,
    concat_ranges,
    mix64,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or she
    that the their they this to was we were which will with would you

    als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach
    nicht sich sie sind und von war wie wird zu

    à au aux avec ce dans de du elle en est et il je la le les ne nous ou par pas plus pour que qui se
    son sont sur un une

    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, python_values(words.cast("binary"))), np.uint64
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts: indices into ``vocabulary``, with per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The vocabulary may contain the empty string, which no id references."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = dict_encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[ids]
        return cls(
            dict_encoded.dictionary,
            ids[is_nonempty],
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_hashes(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every n-gram of ``width`` words, and the number of n-grams per text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` yields one n-gram.
        """
        vocab_hashes = word_hashes(self.vocabulary)
        lengths = (
            np.where(self.counts > 0, np.maximum(self.counts, width), 0)
            if keep_short
            else self.counts
        )
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = vocab_hashes[self.ids]

        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        ngram_counts = np.maximum(lengths - width + 1, 0)
        return (
            mix64(rolling_hashes[concat_ranges(starts[:-1], ngram_counts)]),
            ngram_counts,
        )
