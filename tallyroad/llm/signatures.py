"""Sketches of shingle sets: SuperMinHash signatures, LSH band hashes, and parity bitmaps."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyroad.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flag_run_starts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
)
from tallyroad.llm.words import Words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_RANK_BITS = 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``min_percent`` percent. Each band has ``band_rows`` signature values. The number of bands
    is chosen so that a pair exactly at the threshold shares no band with probability at most
    ``miss_chance``; the false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in 1 to 100 percent"
            )
        if self.bands * self.band_rows >= 1 << (_RANK_BITS - 4):
            raise ValueError("so low a similarity needs fewer rows per band")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_match_prob = (self.min_percent / 100) ** self.band_rows
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))
        )

    @property
    def slots(self) -> int:
        """The signature length: the smallest prime that is at least ``bands * band_rows``."""
        sizes = count(max(2, self.bands * self.band_rows))
        return next(
            size
            for size in sizes
            if all(size % factor for factor in range(2, math.isqrt(size) + 1))
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of the ASCII-lowercased text.

        A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
        """
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, total_size: int, symmetric_diff_size: int) -> bool:
        """Return whether two sets meet the Jaccard threshold, given their summed sizes and symmetric difference."""
        return 100 * (total_size - symmetric_diff_size) >= self.min_percent * (
            total_size + symmetric_diff_size
        )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, counts = Words.of(pc.ascii_lower(texts)).window_hashes(
        shingle_words, keep_short=True
    )
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = flag_run_starts(hashes, lengths_to_segment_ids(counts))
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def super_min_hash(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` values per set (Ertl, "SuperMinHash", 2017). ``slots`` must be prime.

    Each element has its own permutation of the slots and generates a candidate value between j and
    j + 1 for the j-th one; each slot keeps the minimum. Because an element has only one candidate per
    rank, the slots sample the set almost without replacement, which lowers the variance. A set stops
    early once all its slots are filled, since later candidates are always larger.

    The permutations are arithmetic progressions modulo ``slots``. Like random shuffles they are pairwise
    uniform, but they need no per-element table, so each step can be vectorized across all elements.
    """
    signatures = np.full((len(offsets) - 1, slots), _EMPTY_SLOT, np.uint64)
    sizes = np.diff(offsets)
    active_sets = np.flatnonzero(sizes)
    sizes = sizes[sizes > 0]
    row_offsets = np.repeat(active_sets * slots, sizes)
    slot = ((hashes >> 32) * np.uint64(slots) >> 32).astype(np.int64)
    stride = 1 + ((hashes & 0xFFFFFFFF) * np.uint64(slots - 1) >> 32).astype(np.int64)
    state = hashes
    for rank in range(slots):
        state = state + GOLDEN_GAMMA
        candidates = mix64(state) >> _RANK_BITS | np.uint64(rank << (64 - _RANK_BITS))
        np.minimum.at(signatures.reshape(-1), row_offsets + slot, candidates)
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, sizes)
            active_sets = active_sets[has_empty_slot]
            sizes = sizes[has_empty_slot]
            state = state[is_active]
            row_offsets = row_offsets[is_active]
            slot = slot[is_active]
            stride = stride[is_active]
        slot += stride
        slot -= slots * (slot >= slots)
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int, band_rows: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket ID per set and band, seeded by band index to keep bands separate."""
    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(band_rows):
        buckets = mix64(
            buckets * GOLDEN_GAMMA
            + signatures[:, row * num_bands : (row + 1) * num_bands]
        )
    return buckets.view(np.int64)


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap for each set, sized at four to eight bits per element, in which each element flips one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size
    of their sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    sizes = np.diff(offsets)
    num_bits = 1 << np.ceil(np.log2(np.maximum(4 * sizes, 64))).astype(np.int64)
    bit_offsets = lengths_to_offsets(num_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(num_bits - 1, sizes)
    )
    parities = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(parities, bitorder="little"), bit_offsets // 8)


class Outline:
    """A set's size and parity bitmap, used to prune most dissimilar pairs with no false negatives."""

    __slots__ = ("size", "_bits", "_parity")

    def __init__(self, size: int, bitmap: bytes):
        self.size = size
        self._bits = 8 * len(bitmap)
        self._parity = int.from_bytes(bitmap, "little")

    def least_difference(self, other: "Outline") -> int:
        """Return a lower bound on the size of the two sets' symmetric difference."""
        if self._bits == other._bits:
            return (self._parity ^ other._parity).bit_count()
        num_bits = min(self._bits, other._bits)
        return max(
            abs(self.size - other.size),
            (self._folded(num_bits) ^ other._folded(num_bits)).bit_count(),
        )

    def _folded(self, target_bits: int) -> int:
        num_bits, parity = self._bits, self._parity
        while num_bits > target_bits:
            num_bits //= 2
            parity = (parity >> num_bits) ^ (parity & ((1 << num_bits) - 1))
        return parity
