"""Scoring documents by masked pseudo-log-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each word in turn is masked and predicted from both sides; a document's score is the sum of the
log-probabilities. A :class:`WindowNetwork` predicts the word's token, and a :class:`WordModel` the word
among those that share the token, however many there are. The counts and the training cover every word
of the corpus.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, pmod, try_divide, xxhash64

from tallyroad.llm import corpus, lexicon
from tallyroad.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_segment_ids,
    segment_sums,
)
from tallyroad.llm.tasks import (
    map_partitions,
    map_slices,
    shuffles_released,
    sum_partition_vectors,
)
from tallyroad.llm.window_network import NetworkShape, WindowNetwork
from tallyroad.llm.word_model import (
    NUM_WORD_SHAPES,
    TOKEN_DTYPE,
    WordModel,
    count_words,
)
from tallyroad.llm.words import Words
from tallyroad.sources.scratch import materialize, create_scratch_dir, scratch_scope

PHASES = 4


@dataclass(frozen=True)
class MaskedModel:
    """The two parts of fixed size, which every task gets, and the Parquet folder that holds the lexicon."""

    words: WordModel
    network: WindowNetwork
    lexicon_dir: str

    def to_bytes(self) -> bytes:
        """The model as the content of an ``.npz`` file, which names the lexicon's folder."""
        content = io.BytesIO()
        words = vars(self.words) | {
            "frequent": np.frombuffer(" ".join(self.words.frequent).encode(), np.uint8)
        }
        shape = astuple(self.network.shape)
        np.savez(
            content,
            **words,
            shape=shape,
            weights=self.network.weights,
            lexicon_dir=self.lexicon_dir,
        )
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "MaskedModel":
        """The inverse of :meth:`to_bytes`."""
        saved = np.load(io.BytesIO(content))
        frequent = tuple(word.decode() for word in saved["frequent"].tobytes().split())
        words = WordModel(
            frequent, saved["token_uses"], saved["form_sizes"], saved["byte_counts"]
        )
        return cls(
            words,
            WindowNetwork(NetworkShape(*saved["shape"].tolist()), saved["weights"]),
            saved["lexicon_dir"].item(),
        )


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    phases: int = PHASES,
    lexicon_dir: str | None = None,
) -> MaskedModel:
    """Count all words, and train on every word ``epochs`` times.

    The documents are dealt into ``phases``. In each, every task trains a copy of the network on its
    share, and the copies are averaged by the number of words that they saw; so the weights depend
    on the partitioning. With no epochs, or no words, the model predicts by frequency alone.

    The lexicon is written to the new folder ``lexicon_dir``. Name one to keep the model beyond this
    application; the default lies in the shared scratch folder.
    """
    texts = corpus.texts(docs)
    lexicon_dir = (
        lexicon_dir or f"{create_scratch_dir(docs.sparkSession, 'lexicon')}/rows"
    )
    with scratch_scope(), shuffles_released(docs.sparkSession):
        counts = materialize(count_words(texts))
        words = WordModel.of(counts, shape.tokens)
        words.lexicon_of(counts).write.parquet(lexicon_dir)
        network = WindowNetwork.untrained(shape, words.token_uses)
        dealt = texts.select(
            pmod(xxhash64("doc_id", "text"), lit(phases)).cast("int").alias("phase"),
            "text",
        )
        encoded = materialize(
            map_slices(dealt, partial(_encode, words), "tokens binary, phase int"),
            "phase",
        )
        for step in range(epochs * phases):
            network = _train_phase(
                encoded.where(col("phase") == step % phases).select("tokens"),
                network,
                step,
            )
    return MaskedModel(words, network, lexicon_dir)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_tokens`` (its words), their ``n_bytes``, and the summed natural ``log_likelihood``.

    ``mean_log_prob`` and ``pseudo_perplexity`` are per word. ``bits_per_byte`` compares best across
    languages, whose words differ in length; lower is more like the training corpus. A text without
    words has a likelihood of zero and null for these three. A perplexity beyond a double is infinite.
    """
    columns = f"doc_id bigint, n_tokens bigint, n_bytes bigint, log_likelihood double, {lexicon.OCCURRENCES_SCHEMA}"
    spelt = map_partitions(
        corpus.texts(docs), partial(_score, model), columns, lexicon.BLOCK_BYTES
    )
    gains = docs.sparkSession.read.schema(lexicon.LEXICON_SCHEMA).parquet(
        model.lexicon_dir
    )
    scored = lexicon.add_lexicon_values(spelt, gains, "log_likelihood")
    mean = try_divide("log_likelihood", "n_tokens")
    bits = try_divide("log_likelihood", "n_bytes") / -math.log(2)
    return scored.withColumns(
        {"mean_log_prob": mean, "pseudo_perplexity": exp(-mean), "bits_per_byte": bits}
    )


def _train_phase(
    encoded: DataFrame, network: WindowNetwork, seed: int
) -> WindowNetwork:
    def weighted_change(slices: Iterator[pa.RecordBatch]) -> np.ndarray:
        unpacked = (to_byte_buffer(rows["tokens"]) for rows in slices)
        documents = (
            (data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize)
            for data, offsets in unpacked
        )
        trained, seen = network.trained_on(documents, seed)
        return np.append(trained.weights - network.weights, 1).astype(np.float64) * seen

    change, seen = np.split(
        sum_partition_vectors(encoded, weighted_change, len(network.weights) + 1), [-1]
    )
    return WindowNetwork(
        network.shape,
        (network.weights + change / np.maximum(seen, 1)).astype(np.float32),
    )


def _encode(model: WordModel, docs: pa.RecordBatch) -> tuple:
    words = Words.of(docs["text"])
    return (
        to_binary_array(model.token_ids(words.vocabulary)[words.ids], words.offsets),
        docs["phase"],
    )


def _score(model: MaskedModel, slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Scores as if the lexicon were empty, with the words to look up in it."""
    for block, docs in zip(lexicon.generate_block_ids(), slices):
        words = Words.of(docs["text"])
        ids = model.words.token_ids(words.vocabulary)
        by_token = model.network.log_probabilities(ids[words.ids], words.offsets)
        by_word = by_token + model.words.as_unknown(words.vocabulary, ids)[words.ids]
        likelihoods = np.bincount(
            lengths_to_segment_ids(words.counts), by_word, len(docs)
        ).astype(np.float64)
        sizes = segment_sums(
            np.diff(to_byte_buffer(words.vocabulary)[1])[words.ids], words.offsets
        )
        yield docs[
            "doc_id"
        ], words.counts, sizes, likelihoods, *lexicon.encode_occurrences(
            block, words, ids < NUM_WORD_SHAPES
        )
