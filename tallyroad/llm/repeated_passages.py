"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. **Find candidates.** Hash every sliding window of words. If a window's hash also occurs in a document
   with a smaller ID, record the nearest such document as its source (the ``witness`` column). Each
   task deduplicates locally and emits a hash only once per slice, so common passages do not cause
   skew. Consecutive windows with the same source are merged into a passage.
2. **Extract excerpts.** Read each candidate passage from its source document and send it to the shard
   of the document that may repeat it.
3. **Match.** Each shard compiles its excerpts into automata and scans all its documents with them.
   Only an exact match confirms a duplicate, so a hash collision alone never removes a word.

A document is scanned only by the automata of its own shard and nothing is broadcast, so the work
scales linearly with the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64

from tallyroad.llm import corpus, packets
from tallyroad.llm.arrays import flag_run_starts, python_values, concat_ranges, mix64
from tallyroad.llm.packets import PACKET_SCHEMA, map_shards, cogroup_shards
from tallyroad.llm.tasks import map_partitions, map_slices, shuffles_released
from tallyroad.llm.words import Words
from tallyroad.sources.scratch import materialize, create_scratch_dir, scratch_scope

WINDOW_WORDS = 13
SHARD_BYTES = 2 << 20
WAVES = 2
_TEXT_SHARDS_PER_HASH_SHARD = 4
_MAX_AUTOMATON_CHARS = 1_500_000

# ``echoed`` flags a window that occurs more than once within the same document.
_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("start", "<i4"), ("echoed", "?"), ("doc_id", "<i8")]
)
_REPEAT_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("echoed", "?"),
        ("doc_id", "<i8"),
        ("witness", "<i8"),
        ("shift", "<i4"),
    ]
)

_PASSAGE_SCHEMA = "doc_id bigint, witness bigint, start int, length int"
_EXCERPT_SCHEMA = "shard bigint, witness bigint, words binary"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:int, end:int>>"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    waves: int = WAVES,
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs in a document with a smaller ID.

    Returns ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed``, and the ``removed`` spans as word offsets. Windows are matched against the original
    input. Rows with the same ID are processed in one task and are not deduplicated against each other.
    Rows with a null ID have no words removed and cause no removals from other rows.

    A task holds about ``shard_bytes`` of text at a time. The hashes are larger than the text, so they are
    shuffled in ``waves`` passes; more passes use less disk. Neither setting affects the result.
    """
    if min(width, shard_bytes, waves) < 1:
        raise ValueError("width, shard size and waves must be positive")
    texts = corpus.texts(docs)
    non_null_id_df = texts.where(isnotnull("doc_id"))
    shards = max(1, math.ceil(corpus.total_text_bytes(docs) / shard_bytes))

    def assign_shard(id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(shards)).alias("shard")

    def shard_documents() -> DataFrame:
        return non_null_id_df.select(
            assign_shard("doc_id"), "doc_id", col("text").cast("binary")
        )

    candidates_df = _find_candidate_passages(
        non_null_id_df, width, math.ceil(shards / _TEXT_SHARDS_PER_HASH_SHARD), waves
    )
    requests_df = candidates_df.select(
        assign_shard("witness"),
        "witness",
        "start",
        "length",
        assign_shard("doc_id").alias("asker"),
    )
    excerpts_df = cogroup_shards(
        shard_documents(), requests_df, _extract_excerpts, _EXCERPT_SCHEMA
    )
    cleaned_df = cogroup_shards(
        shard_documents(),
        excerpts_df,
        partial(_match_and_remove_passages, width=width),
        _CLEANED_SCHEMA,
    )
    null_id_df = texts.where(isnull("doc_id")).withColumn(
        "text", col("text").cast("binary")
    )
    return cleaned_df.unionByName(
        map_slices(
            null_id_df,
            partial(_match_and_remove_passages, quotes=None, width=width),
            _CLEANED_SCHEMA,
        )
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, shards: int, waves: int
) -> DataFrame:
    """Return each document's candidate duplicate passages as word ranges in their source documents."""
    spark = texts.sparkSession
    path = f"{create_scratch_dir(spark, 'passages')}/rows"
    with scratch_scope(), shuffles_released(spark):
        repeat_dfs = []
        for wave in range(waves):
            packets_df = map_partitions(
                texts,
                partial(_emit_window_packets, width, shards, wave, waves),
                PACKET_SCHEMA,
            )
            repeat_dfs.append(
                materialize(
                    map_shards(
                        packets_df, partial(_match_windows, shards), PACKET_SCHEMA
                    )
                )
            )
        map_shards(
            reduce(DataFrame.union, repeat_dfs),
            partial(_merge_adjacent_windows, width),
            _PASSAGE_SCHEMA,
        ).write.parquet(path)
    return spark.read.schema(_PASSAGE_SCHEMA).parquet(path)


def _emit_window_packets(
    width: int, shards: int, wave: int, waves: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield window packets sharded by hash, plus packets of within-slice repeats under negative shard IDs."""
    for docs in slices:
        hashes, counts = Words.of(docs["text"]).window_hashes(width)
        wave_indices = np.flatnonzero((hashes >> 32) * np.uint64(waves) >> 32 == wave)
        starts = concat_ranges(np.zeros_like(counts), counts)
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), counts)
        unique_windows, repeats = _deduplicate_windows(
            packets.records(
                _WINDOW_DTYPE,
                hashes[wave_indices],
                starts[wave_indices],
                False,
                doc_ids[wave_indices],
            )
        )
        yield packets.pack(
            unique_windows,
            (unique_windows["hash"] & 0xFFFFFFFF) * np.uint64(shards) >> 32,
        )
        shard_ids, packed_repeats = _pack_repeats(repeats, shards)
        yield ~shard_ids, packed_repeats


def _match_windows(shards: int, received: pa.Table) -> tuple:
    shard_ids = received["shard"].to_numpy()
    if shard_ids[0] < 0:
        return ~shard_ids, received["records"]
    return _pack_repeats(
        _deduplicate_windows(packets.unpack(received, _WINDOW_DTYPE).copy())[1], shards
    )


def _pack_repeats(repeats: np.ndarray, shards: int) -> tuple:
    # Sort so that adjacent records differ mainly in their start offset, which compresses well.
    doc_id_hashes = mix64(repeats["doc_id"].astype(np.uint64))
    order = np.argsort(doc_id_hashes << 24 | repeats["start"].astype(np.uint64))
    return packets.pack(repeats.take(order), doc_id_hashes[order] % np.uint64(shards))


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest document's window for each hash, and a repeat record for each later document with it."""
    order = np.argsort(np.ascontiguousarray(windows["hash"]))
    matches_previous = ~flag_run_starts(windows["hash"][order])
    duplicate_indices = order[matches_previous | np.roll(matches_previous, -1)]
    duplicates = windows.take(duplicate_indices)
    duplicate_indices = duplicate_indices[
        np.lexsort(
            (duplicates["doc_id"], np.cumsum(flag_run_starts(duplicates["hash"])))
        )
    ]

    is_first_for_doc = flag_run_starts(
        windows["hash"][duplicate_indices], windows["doc_id"][duplicate_indices]
    )
    windows["echoed"][duplicate_indices[np.roll(~is_first_for_doc, -1)]] = True
    doc_windows = windows.take(duplicate_indices[is_first_for_doc])
    is_earliest = flag_run_starts(doc_windows["hash"])
    later_windows = doc_windows.take(np.flatnonzero(~is_earliest))
    source_windows = doc_windows.take(np.flatnonzero(~is_earliest) - 1)

    keep_mask = np.ones(len(windows), bool)
    keep_mask[duplicate_indices] = False
    keep_mask[duplicate_indices[is_first_for_doc][is_earliest]] = True
    shift = source_windows["start"] - later_windows["start"]
    repeats = packets.records(
        _REPEAT_DTYPE,
        later_windows["start"],
        later_windows["echoed"],
        later_windows["doc_id"],
        source_windows["doc_id"],
        shift,
    )
    return windows.take(np.flatnonzero(keep_mask)), repeats


def _merge_adjacent_windows(width: int, received: pa.Table) -> tuple:
    """Merge consecutive repeated windows into passages.

    A window that recurs within its own document is left unmerged so that all its occurrences are matched.
    """
    repeats = packets.unpack(received, _REPEAT_DTYPE)
    repeats = repeats.take(np.lexsort((repeats["start"], repeats["doc_id"])))
    run_keys = repeats["start"] - np.arange(len(repeats))
    force_split = repeats["echoed"] | np.roll(repeats["echoed"], 1)
    run_starts = np.flatnonzero(
        flag_run_starts(
            repeats["doc_id"], repeats["witness"], repeats["shift"], run_keys
        )
        | force_split
    )
    first_windows = repeats.take(run_starts)
    lengths = np.diff(run_starts, append=len(repeats)) + width - 1
    return (
        first_windows["doc_id"].copy(),
        first_windows["witness"].copy(),
        first_windows["start"] + first_windows["shift"],
        lengths,
    )


def _extract_excerpts(docs: pa.Table, requests: pa.Table) -> list:
    requests_by_source: dict[int, set] = {}
    for source_id, *request in zip(
        *(
            python_values(requests[name])
            for name in ("witness", "start", "length", "asker")
        )
    ):
        requests_by_source.setdefault(source_id, set()).add(tuple(request))
    excerpts = []
    for source_id, text in dict.fromkeys(
        zip(python_values(docs["doc_id"]), python_values(docs["text"]))
    ):
        if source_id in requests_by_source:
            words = text.split()
            excerpts += [
                (target_shard, source_id, b" ".join(words[start : start + length]))
                for start, length, target_shard in requests_by_source[source_id]
            ]
    return list(zip(*excerpts))


def _match_and_remove_passages(
    docs: pa.Table | pa.RecordBatch, quotes: pa.Table | None, width: int
) -> list:
    padded_texts = [
        _pad_with_spaces(text.split()) for text in python_values(docs["text"])
    ]
    doc_ids = docs["doc_id"].to_pylist()
    match_ends_per_doc: list[list[int]] = [[] for _ in padded_texts]
    for automaton in _build_automata(quotes, width) if quotes else ():
        for doc_id, padded_text, match_ends in zip(
            doc_ids, padded_texts, match_ends_per_doc
        ):
            match_ends += [
                end
                for end, source_id in automaton.iter(padded_text)
                if source_id < doc_id
            ]
    return list(
        zip(
            *(
                (doc_id, *_remove_matched_spans(padded_text, match_ends, width))
                for doc_id, padded_text, match_ends in zip(
                    doc_ids, padded_texts, match_ends_per_doc
                )
            )
        )
    )


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that phrases match only at word boundaries."""
    return b" ".join([b"", *words, b""]).decode()


def _build_automata(quotes: pa.Table, width: int) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each phrase to its smallest source document ID.

    Each excerpt in ``quotes`` is split into ``width``-word phrases that together cover all its words.
    Because the phrases have the same word count, at most one can end at any given word of a document.
    """
    automaton, num_chars = ahocorasick.Automaton(), 0
    for source_id, excerpt in sorted(
        zip(python_values(quotes["witness"]), python_values(quotes["words"]))
    ):
        words = excerpt.split()
        last_start = len(words) - width
        for start in (
            [*range(0, last_start, width), last_start] if last_start >= 0 else ()
        ):
            phrase = _pad_with_spaces(words[start : start + width])
            if phrase not in automaton:
                automaton.add_word(phrase, source_id)
                num_chars += len(phrase)
            if num_chars >= _MAX_AUTOMATON_CHARS:
                automaton.make_automaton()
                yield automaton
                automaton, num_chars = ahocorasick.Automaton(), 0
    if num_chars:
        automaton.make_automaton()
        yield automaton


def _remove_matched_spans(
    padded_text: str, match_ends: list[int], width: int
) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Remove matched phrases and return the remaining text, total and removed word counts, and removed spans.

    ``match_ends`` holds the index of each match's trailing space in ``padded_text``.
    """
    if not match_ends:
        return padded_text[1:-1], padded_text.count(" ") - 1, 0, []
    spans: list[tuple[int, int]] = []
    char_offset = word_offset = 0
    for end in sorted(match_ends):
        word_offset += padded_text.count(" ", char_offset, end)
        char_offset = end
        start = (
            spans.pop()[0]
            if spans and spans[-1][1] >= word_offset - width
            else word_offset - width
        )
        spans.append((start, word_offset))
    words = padded_text[1:-1].split(" ")
    boundaries = [0, *(boundary for span in spans for boundary in span), len(words)]
    kept_segments = [
        " ".join(words[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]
    return (
        " ".join(kept_segments),
        len(words),
        sum(end - start for start, end in spans),
        spans,
    )
