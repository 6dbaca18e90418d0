"""Cluster near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Texts with the same shingle set form one *node*. Nodes whose signatures match on a band share a
*bucket*. The resulting components are the same as if every pair in every bucket were verified, but
the full set of pairs is never materialized, since one bucket may hold a third of the corpus:

1. Buckets are split into blocks, and each node selects its first and its nearest candidate in its block.
   This takes linear time and connects nearly all of a component, regardless of its size.
2. In buckets that still span multiple components, only nodes outside the largest component are compared
   against all blocks, with one block pair per work unit. Their nearest candidates are verified first,
   and the fanout grows until no candidates remain.

Parity bitmaps prune candidates with no false negatives. Every selected pair is verified on the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial
from heapq import nsmallest
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyroad.llm import corpus, signatures
from tallyroad.llm.arrays import to_list_array, python_values
from tallyroad.llm.signatures import Outline, Similarity
from tallyroad.llm.tasks import map_slices, shuffles_released
from tallyroad.operators.components import connected_components
from tallyroad.operators.joins import lookup_join
from tallyroad.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
)

BLOCK_NODES = 256
_FANOUT_GROWTH = 64

_SKETCHES = f"key {corpus.ROW_KEY_TYPE}, set_key binary, n_shingles bigint, buckets array<bigint>, parity binary"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest document id in the connected component. That document is flagged as
    ``kept``, as are exact duplicates of its row. Ties between different texts with the same id are broken
    by digest. Texts with no words never match. ``block_size`` sizes the work units and does not affect the result.
    """
    return _flag_duplicates(docs, similarity, block_size).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping one row per component found by :func:`find_near_duplicates`."""
    canonical_docs = _flag_duplicates(docs, similarity, BLOCK_NODES).where("kept")
    return corpus.select_rows_by_key(docs, canonical_docs.select("key").distinct())


def _flag_duplicates(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    texts = docs.select(
        corpus.row_key().alias("key"), corpus.sanitize_text().alias("text")
    )
    with shuffles_released(docs.sparkSession):
        sketches = materialize(
            map_slices(
                texts, partial(_compute_sketches, similarity=similarity), _SKETCHES
            )
        )
        distinct_sketches = corpus.first_row_per_key(
            sketches.where(col("n_shingles") > 0), "set_key", "key"
        )
        nodes = materialize(
            distinct_sketches.withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(nodes, texts, similarity, block_size)

    labelled_nodes = nodes.join(components, "node", "left").select(
        "set_key", "key", _component_id()
    )
    canonical_keys = labelled_nodes.groupBy("component").agg(
        F.min("key").alias("leader")
    )
    canonical_by_set = lookup_join(
        labelled_nodes.drop("key"), canonical_keys, ["component"], costly=True
    ).drop("component")
    labelled_docs = lookup_join(
        sketches.select("key", "set_key", "n_shingles"),
        canonical_by_set,
        ["set_key"],
        "left",
    )
    canonical_key = coalesce("leader", "key")
    is_canonical = (canonical_key == col("key")).alias("kept")
    return labelled_docs.select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        is_canonical,
        "key",
    )


def _component_id() -> Column:
    return coalesce("component", "node").alias("component")


def _compute_sketches(rows: pa.RecordBatch, similarity: Similarity) -> tuple:
    hashes, offsets = signatures.shingle_hashes(rows["text"], similarity.shingle_words)
    minhashes = signatures.super_min_hash(hashes, offsets, similarity.slots)
    buckets = signatures.band_hashes(minhashes, similarity.bands, similarity.band_rows)
    return (
        rows["key"],
        [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ],
        np.diff(offsets),
        to_list_array(buckets.reshape(-1), np.arange(len(offsets)) * similarity.bands),
        signatures.parity_bitmaps(hashes, offsets),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one near duplicate."""
    members = materialize(_bucket_members(nodes))
    candidates_by_node = _generate_candidate_pairs(
        _build_local_blocks(members, block_size),
        partial(_select_first_and_nearest, similarity),
    ).groupBy("a")
    selected_candidates = candidates_by_node.agg(
        array(F.min("b"), min_by("b", "distance")).alias("partners")
    )
    initial_pairs = materialize(
        selected_candidates.select("a", explode("partners").alias("b"))
    )

    # A node with no candidates can be skipped from here on if its buckets were searched exhaustively.
    large_bucket_nodes = members.where(col("bucket_size") > block_size).select("node")
    active_nodes = nodes.join(
        initial_pairs.select("a").union(large_bucket_nodes).toDF("node").distinct(),
        "node",
    ).select("node", "key")
    active_texts = materialize(
        corpus.first_row_per_key(
            texts.join(active_nodes, "key").select("node", "text"), "node"
        )
    )

    edges = materialize(_verified(initial_pairs, active_texts, similarity))
    fanout, max_rank = 1, 2
    components = connected_components(edges)
    while max_rank > fanout:
        fanout *= _FANOUT_GROWTH
        labelled_members = materialize(
            members.join(components, "node", "left").withColumn(
                "component", _component_id()
            )
        )
        unresolved_buckets, n_unresolved = materialize_with_count(
            _multi_component_buckets(labelled_members)
        )
        if not n_unresolved:
            break
        # Fetch one candidate beyond the fanout to detect whether any remain for another iteration.
        block_members = _build_block_pairs(
            lookup_join(labelled_members, unresolved_buckets, ["bucket"]), block_size
        )
        candidates = _generate_candidate_pairs(
            block_members, partial(_select_nearest, similarity, fanout + 1)
        )
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy("a").orderBy("distance", "b"))
        )
        ranked, max_rank = materialize_with_aggregate(
            ranked.where(col("rank") <= fanout + 1), F.max("rank")
        )
        if not max_rank:
            break
        new_edges, n_new_edges = materialize_with_count(
            _verified(ranked.where(col("rank") <= fanout), active_texts, similarity)
        )
        if n_new_edges:
            edges = edges.union(new_edges)
            components = connected_components(edges)
    return components


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, along with each member's full list of ``buckets``.

    Buckets with identical members are deduplicated.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.count(lit(1)).alias("bucket_size"),
        F.min("node").alias("pivot"),
        bit_xor(xxhash64("node")).alias("mark"),
    )
    buckets_by_fingerprint = bucket_stats.where(col("bucket_size") > 1).groupBy(
        "bucket_size", "pivot", "mark"
    )
    buckets = materialize(
        buckets_by_fingerprint.agg(F.min("bucket").alias("bucket")).drop("mark")
    )
    members = lookup_join(node_buckets, buckets, ["bucket"]).join(
        nodes.select("node", "n_shingles", "parity"), "node"
    )
    return members.withColumn(
        "buckets", collect_list("bucket").over(Window.partitionBy("node"))
    )


def _assigned_block_id(size: str, block_size: int) -> Column:
    return pmod(xxhash64("bucket", "node"), ceil(col(size) / block_size))


def _all_block_ids(size: str, block_size: int) -> Column:
    return sequence(lit(0), ceil(col(size) / block_size) - 1)


def _block_member_struct(asks: bool, answers: bool) -> Column:
    role_flags = lit(asks).alias("asks"), lit(answers).alias("answers")
    return struct(
        "node", "component", "buckets", *role_flags, "n_shingles", "parity"
    ).alias("seat")


def _build_local_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into independent blocks, replicating each bucket's lowest node to all its blocks to connect them."""
    is_pivot = col("node") == col("pivot")
    block_ids = when(is_pivot, _all_block_ids("bucket_size", block_size)).otherwise(
        array(_assigned_block_id("bucket_size", block_size))
    )
    singletons = members.withColumns(
        {"component": col("node"), "buckets": array("bucket")}
    )
    return singletons.select(
        "bucket",
        explode(block_ids).alias("block"),
        _block_member_struct(asks=True, answers=True),
    )


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    ``largest`` is the bucket's largest component and ``outsiders`` is the number of members outside it.
    """
    counts = members.groupBy("bucket", "component").count()
    bucket_stats = counts.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return bucket_stats.where(col("outsiders") > 0)


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of nodes outside a bucket's largest component with each block of the full bucket."""
    queries = members.where(col("component") != col("largest")).select(
        "bucket",
        _assigned_block_id("outsiders", block_size).alias("asking"),
        explode(_all_block_ids("bucket_size", block_size)).alias("answering"),
        _block_member_struct(asks=True, answers=False),
    )
    candidates = members.select(
        "bucket",
        explode(_all_block_ids("outsiders", block_size)).alias("asking"),
        _assigned_block_id("bucket_size", block_size).alias("answering"),
        _block_member_struct(asks=False, answers=True),
    )
    return queries.unionByName(candidates)


class _BlockMember(NamedTuple):
    """A node in a work unit, acting as a query (``asks``), a candidate (``answers``) or both."""

    node: int
    component: int
    buckets: np.ndarray
    asks: bool
    answers: bool
    outline: Outline


def _filter_candidates(
    similarity: Similarity, seat: _BlockMember, offered: list[_BlockMember]
) -> Iterator[tuple[float, _BlockMember]]:
    """Yield ``(distance, candidate)`` for candidates in other components that pass the parity bitmap filter."""
    size = seat.outline.size
    min_difference = seat.outline.least_difference
    is_match = similarity.links
    for candidate in offered:
        if candidate.component != seat.component:
            total_size = size + candidate.outline.size
            difference = min_difference(candidate.outline)
            if is_match(total_size, difference):
                yield difference / total_size, candidate


def _select_first_and_nearest(
    similarity: Similarity, bucket: int, seat: _BlockMember, offered: list[_BlockMember]
) -> set:
    candidates = [
        (distance, other.node)
        for distance, other in _filter_candidates(similarity, seat, offered)
    ]
    return {candidates[0], min(candidates)} if candidates else set()


def _select_nearest(
    similarity: Similarity,
    count: int,
    bucket: int,
    seat: _BlockMember,
    offered: list[_BlockMember],
) -> list:
    """Return the ``count`` nearest candidates. Nodes that share several buckets are paired only in the lowest one."""
    lower_buckets = set(seat.buckets[seat.buckets < bucket].tolist())
    candidates = _filter_candidates(similarity, seat, offered)
    return nsmallest(
        count,
        (
            (distance, other.node)
            for distance, other in candidates
            if lower_buckets.isdisjoint(other.buckets)
        ),
    )


def _generate_candidate_pairs(block_members: DataFrame, select_candidates) -> DataFrame:
    """Pair each query node ``a`` with the nodes ``b`` chosen by ``select_candidates``, including their ``distance``."""
    work_units = block_members.groupBy(block_members.drop("seat").columns).agg(
        collect_list("seat").alias("seats")
    )

    def generate_pairs(batch: pa.RecordBatch) -> list:
        *member_fields, sizes, bitmaps = map(
            python_values, batch["seats"].flatten().flatten()
        )
        all_members = map(_BlockMember, *member_fields, map(Outline, sizes, bitmaps))
        pairs = []
        for bucket, n_members in zip(
            python_values(batch["bucket"]),
            python_values(batch["seats"].value_lengths()),
        ):
            members = sorted(islice(all_members, n_members), key=lambda seat: seat.node)
            candidates = [member for member in members if member.answers]
            pairs += [
                (member.node, *candidate)
                for member in members
                if member.asks
                for candidate in select_candidates(bucket, member, candidates)
            ]
        return list(zip(*pairs))

    return map_slices(
        work_units.select("bucket", "seats"),
        generate_pairs,
        "a bigint, distance double, b bigint",
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that meet the similarity threshold, comparing actual shingles rather than hashes."""
    pairs = pairs.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()
    texts = texts.select("node", col("text").cast("binary"))
    # Candidate selection favours low node ids, so the smaller id of a pair is the join key that can be skewed.
    text_pairs = lookup_join(pairs, texts.toDF("b", "b_text"), ["b"]).join(
        texts.toDF("a", "a_text"), "a"
    )

    def verify_pairs(batch: pa.RecordBatch) -> list:
        shingle_sets = (
            map(similarity.shingles, python_values(batch[column]))
            for column in ("a_text", "b_text")
        )
        match_mask = [
            similarity.links(len(a) + len(b), len(a) + len(b) - 2 * len(a & b))
            for a, b in zip(*shingle_sets)
        ]
        return batch.select(["a", "b"]).filter(pa.array(match_mask)).columns

    return map_slices(text_pairs, verify_pairs, "a bigint, b bigint")
