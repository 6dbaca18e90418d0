"""Sum word values per document, using a lexicon too large to fit in a single task.

Documents are processed in blocks. Each distinct word is looked up once per block, so the join has far
fewer rows than the corpus has words, and frequent words do not become hot keys. The results are grouped
back by block, where documents reference them by index. No text is shuffled and nothing is broadcast.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tallyroad.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tallyroad.llm.packets import cogroup_shards
from tallyroad.llm.words import Words, word_hashes
from tallyroad.sources.scratch import materialize

# Larger blocks deduplicate more repeated words, so fewer rows are shuffled.
BLOCK_BYTES = 16 << 20

LEXICON_SCHEMA = "word bigint, value double"
OCCURRENCES_SCHEMA = (
    "block bigint, first_number int, new_words array<bigint>, numbers binary"
)
_WORD_INDEX_DTYPE = np.dtype("<i4")


def entries(words: pa.Array, values: np.ndarray) -> tuple:
    """Build the :data:`LEXICON_SCHEMA` columns, keying each word by its 64-bit hash."""
    return word_hashes(words).view(np.int64), values


def generate_block_ids() -> Iterator[int]:
    """Generate block ids for the current task that are unique across its stage."""
    return count(TaskContext.get().partitionId() << 32)


def encode_occurrences(block_id: int, words: Words, vocab_mask: np.ndarray) -> tuple:
    """Build the :data:`OCCURRENCES_SCHEMA` columns for a block of documents, filtering words by ``vocab_mask``.

    ``numbers`` holds the word index of each selected occurrence in a document. Each word's hash is stored
    once per block, in the ``new_words`` of one document, whose indices start at ``first_number``.
    """
    is_selected = vocab_mask[words.ids]
    word_indices = (np.cumsum(vocab_mask) - 1).astype(_WORD_INDEX_DTYPE)[
        words.ids[is_selected]
    ]
    offsets = lengths_to_offsets(is_selected)[words.offsets]
    vocab_offsets = np.append(0, np.maximum.accumulate(word_indices) + 1)[offsets]
    hashes = word_hashes(words.vocabulary.filter(vocab_mask)).view(np.int64)
    return (
        np.full(len(words.counts), block_id),
        vocab_offsets[:-1],
        to_list_array(hashes, vocab_offsets),
        to_binary_array(word_indices, offsets),
    )


def add_lexicon_values(docs: DataFrame, lexicon: DataFrame, total: str) -> DataFrame:
    """Add each word occurrence's value to the ``total`` column and drop the :data:`OCCURRENCES_SCHEMA` columns.

    All rows are preserved. Words missing from the lexicon contribute zero.
    """
    docs = materialize(docs)
    payload = docs.drop("block", "first_number", "new_words", "numbers")
    block_words = docs.select(
        "block", "first_number", posexplode("new_words").alias("place", "word")
    )
    lookup_keys = block_words.select(
        "block", col("first_number") + col("place"), "word"
    ).toDF("shard", "number", "word")
    word_values = lookup_keys.join(lexicon.hint("merge"), "word").drop("word")
    sharded_docs = docs.select(col("block").alias("shard"), "numbers", *payload.columns)
    return cogroup_shards(
        sharded_docs,
        word_values,
        partial(_accumulate_values, total),
        payload.schema.toDDL(),
    )


def _accumulate_values(total: str, docs: pa.Table, answers: pa.Table) -> list:
    data, offsets = to_byte_buffer(docs["numbers"].combine_chunks())
    word_indices = data.view(_WORD_INDEX_DTYPE)
    values = np.zeros(word_indices.max(initial=0) + 1)
    values[answers["number"].to_numpy()] = answers["value"].to_numpy()
    sums = np.bincount(
        lengths_to_segment_ids(np.diff(offsets) // _WORD_INDEX_DTYPE.itemsize),
        values[word_indices],
        len(docs),
    )
    payload = docs.drop_columns(["shard", "numbers"])
    return [
        payload[name].to_numpy() + sums if name == total else payload[name]
        for name in payload.column_names
    ]
