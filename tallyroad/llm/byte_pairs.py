"""Byte-level byte-pair encoding and decoding.

Encoding merges, again and again, the leftmost pair of neighbouring tokens whose joined bytes have
the lowest rank. A segment tree over a piece's byte positions keeps that pair at its root. A merge
changes three leaves, so a piece of n bytes costs O(n log n) however repetitive it is.
"""

import base64
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from tallyroad.llm import corpus
from tallyroad.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    python_values,
    concat_ranges,
)
from tallyroad.llm.tasks import map_slices
from tallyroad.llm.word_cache import Encoded, WordCache

# The split pattern of the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A tree node is a rank in its high half and a position in its low half, so the least is the leftmost best pair.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_TOMBSTONE = -1
_MIN_FOREST_SIZE = 16
_FOREST_LEAVES = 1 << 16


@dataclass(frozen=True)
class Ranks:
    """A vocabulary in the ``.tiktoken`` format, one base64 token and its rank per line, and its split pattern."""

    listing: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Ranks":
        """Read a local file, which the executors need not have."""
        return cls(Path(path).read_bytes(), pattern)


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``doc_id`` and token ``ids`` of each document. There are no special tokens; an empty text has no ids."""

    def encode_slice(rows: pa.RecordBatch):
        return rows["doc_id"], codec_of(ranks).encode(rows["text"])

    return map_slices(corpus.texts(docs), encode_slice, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """``doc_id`` and the ``decoded`` bytes of each row's ``ids``.

    A null list gives no bytes. A list with a null or unknown id gives null.
    """

    def decode_slice(rows: pa.RecordBatch):
        return rows["doc_id"], codec_of(ranks).decode(rows["ids"])

    rows = encoded.select(corpus.doc_id(), col("ids").cast("array<bigint>"))
    return map_slices(rows, decode_slice, "doc_id bigint, decoded binary")


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """The columns of :func:`encode` and of :func:`decode`, from one visit to Python."""

    def both(rows: pa.RecordBatch):
        ids = codec_of(ranks).encode(rows["text"])
        return rows["doc_id"], ids, codec_of(ranks).decode(ids)

    return map_slices(
        corpus.texts(docs), both, "doc_id bigint, ids array<int>, decoded binary"
    )


class Codec:
    """Encodes and decodes the rows of one task."""

    def __init__(self, ranks: Ranks):
        fields = ranks.listing.split()
        rank_of = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        if any(bytes([byte]) not in rank_of for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        token_of = {rank: token for token, rank in rank_of.items()}
        self._tokens = pa.array(
            map(token_of.get, range(max(token_of) + 1)), pa.large_binary()
        )
        self._byte_ranks = np.array([rank_of[bytes([byte])] for byte in range(256)])
        self._pairs = {
            rank_of[token[:cut]] << _POSITION_BITS | rank_of[token[cut:]]: rank
            for token, rank in rank_of.items()
            for cut in range(1, len(token))
            if token[:cut] in rank_of and token[cut:] in rank_of
        }
        self._pair_keys = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _NO_RANK])
        # This engine knows the same Unicode letters as tiktoken's; the regex module knows newer ones.
        self._split = pre_tokenizers.Split(
            Regex(ranks.pattern), "removed", invert=True
        ).pre_tokenize_str
        # Another pattern might join what the cache cuts apart.
        self._cache = (
            WordCache(self._encode_strings) if ranks.pattern == SPLIT_PATTERN else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        ids, offsets = (
            self._cache.encode(texts)
            if self._cache
            else self._encode_strings(python_values(texts))
        )
        return to_list_array(ids.astype(np.int32), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids, or null if one of its ids is unknown."""
        flat = ids.flatten()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_range = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, flat, None))
        unknown = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        data, token_offsets = to_byte_buffer(tokens.fill_null(b""))
        return pc.if_else(
            np.diff(np.searchsorted(unknown, offsets)) == 0,
            to_binary_array(data, token_offsets[offsets]),
            None,
        )

    def _encode_strings(self, strings: list[str]) -> Encoded:
        split, first_pieces = [], [0]
        for string in strings:
            split += [piece for piece, _ in self._split(string)]
            first_pieces.append(len(split))
        pieces = pa.array(split, pa.large_binary())
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)

        # A token stands at the position of its first byte. A piece that is a token needs no merging.
        tokens = self._byte_ranks[data]
        as_one = pc.index_in(pieces, self._tokens).fill_null(_TOMBSTONE).to_numpy()
        whole = as_one != _TOMBSTONE
        tokens[np.repeat(whole, lengths)] = _TOMBSTONE
        tokens[starts[whole]] = as_one[whole]

        depths = np.where(whole, 0, np.ceil(np.log2(np.maximum(lengths, 1)))).astype(
            int
        )
        for depth in np.unique(depths[depths > 0]).tolist():
            alike = np.flatnonzero(depths == depth)
            at_once = max(1, _FOREST_LEAVES >> depth)
            for some in np.split(alike, range(at_once, len(alike), at_once)):
                if len(some) >= _MIN_FOREST_SIZE:
                    places = concat_ranges(starts[some], lengths[some])
                    tokens[places] = self._merge_forest(
                        tokens[places], lengths[some], depth
                    )
                else:
                    for start, end in zip(starts[some], offsets[some + 1]):
                        tokens[start:end] = self._merge(
                            tokens[start:end].tolist(), depth
                        )
        live = tokens != _TOMBSTONE
        return tokens[live], lengths_to_offsets(live)[offsets[first_pieces]]

    def _merge(self, tokens: list[int], depth: int) -> list[int]:
        """Merge the tokens of one piece, in a tree of ``2 ** depth`` leaves."""
        leaves, size = 1 << depth, len(tokens)
        tokens = [*tokens, _TOMBSTONE]
        after = array("q", range(1, size + 2))
        before = array("q", range(-1, size))
        tree = array("q", [_NO_PAIR]) * (2 * leaves)

        def refresh(at: int) -> None:
            node = leaves + at
            tree[node] = (
                self._pairs.get(
                    tokens[at] << _POSITION_BITS | tokens[after[at]], _NO_RANK
                )
                << _POSITION_BITS
                | at
            )
            while (
                node > 1
                and (least := min(tree[node], tree[node ^ 1])) != tree[node >> 1]
            ):
                node >>= 1
                tree[node] = least

        for at in range(size):
            refresh(at)
        while tree[1] < _NO_PAIR:
            at = tree[1] & _POSITION_MASK
            absorbed = after[at]
            tokens[at], tokens[absorbed] = tree[1] >> _POSITION_BITS, _TOMBSTONE
            after[at] = after[absorbed]
            before[after[at]] = at
            for changed in (absorbed, at, max(before[at], 0)):
                refresh(changed)
        return tokens[:-1]

    def _merge_forest(
        self, flat: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """:meth:`_merge` for many pieces in step, one tree each, so that NumPy does the looping."""
        leaves = 1 << depth
        bases = np.arange(len(lengths)) * 2 * leaves
        places = concat_ranges(bases, lengths)
        tokens = np.full(len(lengths) * 2 * leaves, _TOMBSTONE)
        tokens[places] = flat
        after = np.arange(len(tokens)) + 1
        before = np.arange(len(tokens)) - 1

        def leaf(at: np.ndarray) -> np.ndarray:
            pair = self._pair_keys.get_indexer(
                tokens[at] << _POSITION_BITS | tokens[after[at]]
            )
            return self._pair_ranks[pair] << _POSITION_BITS | at

        trees = np.full(len(tokens), _NO_PAIR)
        trees[places + leaves] = leaf(places)
        by_piece = trees.reshape(-1, 2 * leaves)
        for width in (1 << level for level in reversed(range(depth))):
            children = by_piece[:, 2 * width : 4 * width]
            by_piece[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[trees[bases + 1] < _NO_PAIR]):
            at = trees[bases + 1] & _POSITION_MASK
            absorbed = after[at]
            tokens[at], tokens[absorbed] = (
                trees[bases + 1] >> _POSITION_BITS,
                _TOMBSTONE,
            )
            after[at] = after[absorbed]
            before[after[at]] = at
            changed = np.concatenate([absorbed, at, np.maximum(before[at], bases)])
            base = np.tile(bases, 3)
            nodes = changed + leaves
            trees[nodes] = leaf(changed)
            for _ in range(depth):
                least = np.minimum(trees[nodes], trees[nodes ^ 1])
                nodes = (nodes + base) >> 1
                trees[nodes] = least
        return tokens[places]


@lru_cache(maxsize=1)
def codec_of(ranks: Ranks) -> Codec:
    """The codec of a vocabulary, built once per process."""
    return Codec(ranks)
