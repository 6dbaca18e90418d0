"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence is seeded with the longest pending piece. A subset sum over the remaining lengths
then finds the multiset that best fills the remaining capacity (Gupta and Ho, "A new heuristic algorithm
for the one-dimensional bin-packing problem", 1999; seeding follows Fleszar and Hindi, 2002). Each task
packs its own partition using a bounded pool of pieces, so no tokens are shuffled.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring

from tallyroad.llm import corpus
from tallyroad.llm.tasks import map_partitions
from tallyroad.llm.tokenizer import Tokenizer
from tallyroad.llm.word_cache import TOKEN_DTYPE

# A task's last sequence is rarely full. This much text per task keeps the wasted capacity below 0.1%.
_TEXT_BYTES_PER_TASK = 8 << 20

_SEQUENCE_SCHEMA = """tokens binary, n_tokens bigint,
    pieces array<struct<doc_id:bigint, start:bigint, length:bigint, doc_tokens:bigint, offset:bigint>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``end_id`` is appended to every document. Sequences are padded to ``capacity`` with ``pad_id``, unless
    their length is a power of two. If the best combination of the ``pool_size`` pending pieces leaves more
    than ``max_slack`` token positions unused, an additional piece is split to fill them.
    """

    capacity: int
    end_id: int
    pad_id: int = 0
    max_slack: int = 8
    pool_size: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.pool_size < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and pool size must be positive, and the slack not negative"
            )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, layout: PackingConfig
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``tokens``, ``n_tokens`` (before padding) and ``pieces``.

    ``tokens`` holds little-endian uint32 token ids. Every input token belongs to exactly one piece: an empty
    text yields only the end id, and duplicate rows are each packed. Sequence ids are unique but not
    consecutive. Rows are sorted within each partition first, so task retries produce the same sequences.
    """
    n_partitions = max(
        1, math.ceil(corpus.total_text_bytes(docs) / _TEXT_BYTES_PER_TASK)
    )
    sorted_docs = (
        corpus.texts(docs).coalesce(n_partitions).sortWithinPartitions("doc_id", "text")
    )
    sequences = map_partitions(
        sorted_docs,
        partial(_pack_partition, tokenizer=tokenizer, layout=layout),
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and its slice of ``tokens``."""
    piece_tokens = substring(
        "tokens",
        col("offset") * TOKEN_DTYPE.itemsize + 1,
        col("length") * TOKEN_DTYPE.itemsize,
    )
    return sequences.select(inline("pieces"), "sequence_id", "tokens").withColumn(
        "tokens", piece_tokens
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each length to select to maximize the total without exceeding ``capacity``.

    ``length_counts`` holds ``(length, available count)`` pairs; earlier entries are preferred.
    Sums are tracked in an integer bitset, where bit s is set if the sum s is reachable.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    remaining = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(steps):
        while remaining and not (prev_reachable >> remaining) & 1:
            selected_counts[length] = selected_counts.get(length, 0) + 1
            remaining -= length
    return selected_counts


class _PiecePool:
    """A buffer of pieces waiting to be packed, indexed by length."""

    def __init__(self):
        self._by_length: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        self.pieces = self.tokens = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._by_length:
            insort(self._lengths, len(piece.ids))
        self._by_length.setdefault(len(piece.ids), deque()).append(piece)
        self.pieces += 1
        self.tokens += len(piece.ids)

    def next_sequence(self, layout: PackingConfig) -> list[Piece]:
        selected = [self._take(self._lengths[-1])]
        slack = layout.capacity - len(selected[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length, count in solve_subset_sum(
            ((length, len(self._by_length[length])) for length in candidate_lengths),
            slack,
        ).items():
            selected += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > layout.max_slack and self.pieces:
            piece = self._take(self._lengths[-1])
            selected.append(piece._replace(ids=piece.ids[:slack]))
            self.add(piece._replace(start=piece.start + slack, ids=piece.ids[slack:]))
        return selected

    def _take(self, length: int) -> Piece:
        piece = self._by_length[length].popleft()
        if not self._by_length[length]:
            del (
                self._by_length[length],
                self._lengths[bisect_left(self._lengths, length)],
            )
        self.pieces -= 1
        self.tokens -= length
        return piece


def _pack_partition(
    slices: Iterator[pa.RecordBatch], tokenizer: Tokenizer, layout: PackingConfig
) -> Iterator[list]:
    pool = _PiecePool()

    def drain_pool(piece_threshold: int, token_threshold: int) -> list:
        rows = []
        while pool.pieces > piece_threshold and pool.tokens > token_threshold:
            rows.append(_build_sequence_row(pool.next_sequence(layout), layout))
        return list(zip(*rows))

    for batch in slices:
        token_ids, offsets = tokenizer.encode(batch["text"])
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_token_ids = np.append(doc_token_ids, TOKEN_DTYPE.type(layout.end_id))
            for start in range(0, len(doc_token_ids), layout.capacity):
                pool.add(
                    Piece(
                        doc_id,
                        start,
                        len(doc_token_ids),
                        doc_token_ids[start : start + layout.capacity].copy(),
                    )
                )
        yield drain_pool(layout.pool_size, layout.capacity)
    yield drain_pool(0, 0)


def _build_sequence_row(pieces: list[Piece], layout: PackingConfig) -> tuple:
    *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = np.full(
        0 if length.bit_count() == 1 else layout.capacity - length,
        layout.pad_id,
        TOKEN_DTYPE,
    )
    tokens = np.concatenate(
        [*(piece.ids for piece in pieces), padding], dtype=TOKEN_DTYPE
    )
    piece_metadata = [
        (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
        for p, offset in zip(pieces, offsets)
    ]
    return tokens.tobytes(), length, piece_metadata
