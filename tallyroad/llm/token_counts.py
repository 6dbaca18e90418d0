"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A tokenizer first splits a text into pre-tokens, from left to right, and then encodes each one
independently. A chunk can therefore be tokenized incorrectly only at its edges: it may start inside
a pre-token, and its last pre-tokens lack the text that follows. Suppose the left of two chunks is
correct from some point on, and both start a pre-token at the same position, far enough from the left
chunk's end. That position is then a pre-token boundary in the full text, and since splitting never
looks behind, the right chunk is correct from there on. The first chunk is correct from its start, so
merging at such positions is exact. If two adjacent chunks share no such boundary, the text is
re-chunked with a larger overlap.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    count_if,
    every,
    length,
    lit,
    map_keys,
    octet_length,
    try_element_at,
    when,
)
from tokenizers import Encoding

from tallyroad.llm import corpus
from tallyroad.llm.arrays import python_values
from tallyroad.llm.tasks import map_column_slices, map_slices
from tallyroad.llm.tokenizer import Tokenizer
from tallyroad.operators.joins import lookup_join
from tallyroad.sources.scratch import materialize, materialize_with_aggregate

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead of any split pattern past the end of a pre-token.
_LOOKAHEAD_CHARS = 4

_CHUNK_SCHEMA = (
    "digest binary, chunk bigint, start bigint, is_last boolean, text string"
)
_ENCODED_SCHEMA = "digest binary, chunk bigint, is_last boolean, n_tokens bigint, head map<bigint,int>, tail map<bigint,int>"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, as if it were encoded whole.

    ``n_chunks`` and ``overlap_chars`` describe the final chunking. A text of at most ``chunk_chars``
    is a single chunk and is encoded without a shuffle; an empty text has no tokens.
    Longer texts are deduplicated before encoding.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps need at least one character")
    sized_docs = corpus.texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    fits_one_chunk = (col("n_bytes") <= chunk_chars) | (length("text") <= chunk_chars)
    token_count = map_column_slices(
        col("text"),
        lambda texts: pa.array(np.diff(tokenizer.encode(texts)[1])),
        "bigint",
    )
    short_counts = sized_docs.where(fits_one_chunk).select(
        "doc_id",
        "n_bytes",
        token_count.alias("n_tokens"),
        lit(1).cast("bigint").alias("n_chunks"),
        lit(0).cast("bigint").alias("overlap_chars"),
    )
    long_docs = sized_docs.where(~fits_one_chunk).withColumn(
        "digest", corpus.digest(col("text"))
    )
    long_counts = _count_in_chunks(
        long_docs.select("digest", "text"), tokenizer, chunk_chars, overlap_chars
    )
    return short_counts.unionByName(
        lookup_join(long_docs.drop("text"), long_counts, ["digest"]).drop("digest")
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: Tokenizer, step: int, overlap: int
) -> DataFrame:
    """Count tokens per ``digest``. In the worst case, the overlap grows until a text is a single chunk."""
    results, pending = [], texts
    while True:
        chunks = map_slices(
            pending,
            partial(_split_into_chunks, step=max(step, overlap), overlap=overlap),
            _CHUNK_SCHEMA,
        ).distinct()
        encoded = materialize(
            map_slices(
                chunks,
                partial(_encode_chunks, tokenizer=tokenizer, overlap=overlap),
                _ENCODED_SCHEMA,
            )
        )
        merged, num_unaligned = materialize_with_aggregate(
            _merge_chunk_counts(encoded), count_if(~col("aligned"))
        )
        aligned = merged.where("aligned").drop("aligned")
        results.append(aligned.withColumn("overlap_chars", lit(overlap).cast("bigint")))
        if not num_unaligned:
            return reduce(DataFrame.unionByName, results)
        pending = lookup_join(
            texts,
            merged.where(~col("aligned")).select("digest"),
            ["digest"],
            "left_semi",
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(rows: pa.RecordBatch, step: int, overlap: int) -> list[tuple]:
    chunks = []
    for digest, text in zip(python_values(rows["digest"]), python_values(rows["text"])):
        starts = range(0, max(len(text) - overlap, 1), step)
        chunks += [
            (
                digest,
                start // step,
                start,
                start == starts[-1],
                text[start : start + step + overlap],
            )
            for start in starts
        ]
    return list(zip(*chunks))


def _encode_chunks(chunks: pa.RecordBatch, tokenizer: Tokenizer, overlap: int) -> list:
    """Count each chunk's tokens, and map the pre-token start offsets in both overlaps to token indices."""
    library = tokenizer.library
    # If a chunk ends inside a special token's string, that entire string is tokenized incorrectly.
    margin = _LOOKAHEAD_CHARS + max(
        (len(t.content) for t in library.get_added_tokens_decoder().values()), default=0
    )
    summaries = []
    for start, text in zip(chunks["start"].to_pylist(), python_values(chunks["text"])):
        encoding = library.encode(text, add_special_tokens=False)
        head_boundaries = takewhile(
            lambda boundary: boundary[0] <= overlap,
            _piece_starts(encoding, range(1, len(encoding))),
        )
        tail_boundaries = _piece_starts(encoding, reversed(range(1, len(encoding))))
        tail_boundaries = takewhile(
            lambda boundary: len(text) - boundary[0] <= overlap, tail_boundaries
        )
        head = {
            start + offset: token_idx
            for offset, token_idx in head_boundaries
            if offset >= margin
        }
        tail = {
            start + offset: token_idx
            for offset, token_idx in tail_boundaries
            if len(text) - offset >= margin
        }
        summaries.append((len(encoding), head, tail))
    return [chunks["digest"], chunks["chunk"], chunks["is_last"], *zip(*summaries)]


def _piece_starts(
    encoding: Encoding, token_indices: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield the character offset and index of each given token that starts a pre-token."""
    for token_idx in token_indices:
        if encoding.token_to_word(token_idx) != encoding.token_to_word(token_idx - 1):
            yield encoding.token_to_chars(token_idx)[0], token_idx


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum the token counts of each text's chunks.

    Each adjacent pair adds the left chunk's tokens before their shared boundary, minus the right chunk's.
    """
    next_chunks = encoded.select("digest", (col("chunk") - 1).alias("chunk"), "head")
    chunk_pairs = encoded.drop("head").join(next_chunks, ["digest", "chunk"], "left")
    shared_boundary = array_min(array_intersect(map_keys("tail"), map_keys("head")))
    token_delta = try_element_at("tail", shared_boundary) - try_element_at(
        "head", shared_boundary
    )
    contribution = when(col("is_last"), col("n_tokens")).otherwise(token_delta)
    return chunk_pairs.groupBy("digest").agg(
        F.sum(contribution).alias("n_tokens"),
        count(lit(1)).alias("n_chunks"),
        every(contribution.isNotNull()).alias("aligned"),
    )
