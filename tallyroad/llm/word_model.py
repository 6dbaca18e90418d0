"""Map words to a network's fixed-size vocabulary, and model each word's probability given its token.

The most frequent words get dedicated tokens. All other words share one token per *word shape*,
and are distinguished by absolute discounting (Ney, Essen and Kneser, 1994): a word that occurs
c times, in a shape with N occurrences of T distinct words, has the probability

    (c - 1 + (T + 1) * P(spelling)) / (N + 1)

An occurrence therefore does not contribute to its own score, and an out-of-vocabulary word backs off
to a byte-level spelling model. The counts of all repeated words are kept in a distributed lexicon,
which grows with the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from tallyroad.llm import lexicon
from tallyroad.llm.arrays import to_byte_buffer, lengths_to_segment_ids
from tallyroad.llm.tasks import map_slices, sum_partition_vectors
from tallyroad.llm.words import Words

TOKEN_DTYPE = np.dtype("<u2")
_MAX_TOKEN_BYTES = 64
_WORD_END = 256

# A word's shape combines the classes of its first and last bytes. Class 0 is any byte not listed.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()[]",
    "#$%&*+-/<=>@_|",
)
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
NUM_WORD_SHAPES = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its occurrence count, ``uses``."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        words = Words.of(batch["text"])
        return words.vocabulary, np.bincount(words.ids, minlength=len(words.vocabulary))

    partial_counts = map_slices(
        texts.select("text"),
        count_batch,
        "word string, uses bigint",
        lexicon.BLOCK_BYTES,
    )
    return (
        partial_counts.where(col("uses") > 0)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


@dataclass(frozen=True)
class WordModel:
    """The ``frequent`` words, per-token occurrence counts, and shape and byte counts of the other distinct words."""

    frequent: tuple[str, ...]
    token_uses: np.ndarray
    form_sizes: np.ndarray
    byte_counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, vocab_size: int) -> "WordModel":
        """Fit the model to the output of :func:`count_words`, for a network with ``vocab_size`` tokens."""
        if not NUM_WORD_SHAPES < vocab_size <= np.iinfo(TOKEN_DTYPE).max:
            raise ValueError(
                f"a network must know more than {NUM_WORD_SHAPES} tokens, and at most {np.iinfo(TOKEN_DTYPE).max}"
            )
        short_words = word_counts.where(octet_length("word") <= _MAX_TOKEN_BYTES)
        frequent_words = tuple(
            row.word
            for row in short_words.orderBy(desc("uses"), "word")
            .limit(vocab_size - NUM_WORD_SHAPES)
            .collect()
        )

        def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            token_counts = np.zeros(vocab_size)
            shape_counts = np.zeros(NUM_WORD_SHAPES)
            byte_counts = np.zeros(_WORD_END + 1)
            for batch in batches:
                ids = _token_ids(frequent_words, batch["word"])
                is_shape_token = ids < NUM_WORD_SHAPES
                data, _ = to_byte_buffer(batch["word"].filter(is_shape_token))
                token_counts += np.bincount(ids, batch["uses"].to_numpy(), vocab_size)
                shape_counts += np.bincount(
                    ids[is_shape_token], minlength=NUM_WORD_SHAPES
                )
                byte_counts += np.append(
                    np.bincount(data, minlength=_WORD_END), is_shape_token.sum()
                )
            return np.concatenate([token_counts, shape_counts, byte_counts])

        totals = sum_partition_vectors(
            word_counts, count_partition, vocab_size + NUM_WORD_SHAPES + _WORD_END + 1
        )
        return cls(
            frequent_words,
            *np.split(totals, [vocab_size, vocab_size + NUM_WORD_SHAPES]),
        )

    def token_ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's dedicated token id if it has one, otherwise its shape id (below :data:`NUM_WORD_SHAPES`)."""
        return _token_ids(self.frequent, words)

    def as_unknown(self, words: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return each word's log-probability given its token, assuming the word is not in the lexicon."""
        data, offsets = to_byte_buffer(words)
        byte_log_probs = np.log((self.byte_counts + 1) / (self.byte_counts + 1).sum())
        spelling_log_probs = (
            np.bincount(
                lengths_to_segment_ids(np.diff(offsets)),
                byte_log_probs[data],
                len(words),
            )
            + byte_log_probs[_WORD_END]
        )
        log_backoff_weights = np.log(
            (self.form_sizes + 1) / (self.token_uses[:NUM_WORD_SHAPES] + 1)
        )
        return np.where(
            ids < NUM_WORD_SHAPES,
            log_backoff_weights[ids % NUM_WORD_SHAPES] + spelling_log_probs,
            0,
        )

    def lexicon_of(self, word_counts: DataFrame) -> DataFrame:
        """Build a lexicon of count-based log-probability gains over :meth:`as_unknown`, omitting words with no gain."""

        def compute_gains(batch: pa.RecordBatch) -> tuple:
            ids = self.token_ids(batch["word"])
            batch = batch.filter(ids < NUM_WORD_SHAPES)
            ids = ids[ids < NUM_WORD_SHAPES]
            discounted_log_probs = np.log(
                (batch["uses"].to_numpy() - 1) / (self.token_uses[ids] + 1)
            )
            return lexicon.entries(
                batch["word"],
                np.logaddexp(
                    0, discounted_log_probs - self.as_unknown(batch["word"], ids)
                ),
            )

        return map_slices(
            word_counts.where(col("uses") > 1), compute_gains, lexicon.LEXICON_SCHEMA
        )


def _token_ids(frequent_words: tuple[str, ...], words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    data = np.append(data, np.uint8(0))
    shape_ids = (
        _BYTE_TO_CLASS[data[offsets[:-1]]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[data[offsets[1:] - 1]]
    )
    frequent_indices = (
        pc.index_in(words, pa.array(frequent_words, words.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        frequent_indices < 0, shape_ids, frequent_indices + NUM_WORD_SHAPES
    ).astype(TOKEN_DTYPE)
