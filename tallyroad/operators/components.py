"""Connected components by randomized contraction.

A union-find over each bounded chunk of edges maps every node to the lowest-hashed node in its set.
Edges are relabeled with these representatives, and the process repeats with a new hash until no edges remain.
Each level shrinks the graph by a constant factor, so long chains take a logarithmic number of
levels (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyroad.operators.joins import lookup_join
from tallyroad.sources.scratch import materialize, materialize_with_count

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in an edge list (columns ``a`` and ``b``) to its ``component``, ignoring self-loops.

    A component is identified by one of its nodes. No task holds more than about ``links_per_chunk``
    edges in memory, regardless of component size.
    """
    levels = []
    edges, num_edges = materialize_with_count(_normalize_edges(edges))
    while num_edges:
        # Fuller chunks contract more of the graph; a single chunk contracts all remaining edges.
        num_chunks = math.ceil(num_edges / links_per_chunk)
        representatives = materialize(
            _find_representatives(
                edges.coalesce(num_chunks), len(levels), links_per_chunk
            )
        )
        levels.append(representatives)
        if num_chunks == 1:
            break
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives),
            "b",
            representatives,
            costly=True,
        )
        edges, num_edges = materialize_with_count(_normalize_edges(relabeled))
    if not levels:
        return edges.toDF("node", "component")

    components = levels.pop()
    for representatives in reversed(levels):
        components = materialize(_relabel_nodes(representatives, "leader", components))
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, costly: bool = False
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(
        df, representatives.toDF(column, "_next"), [column], "left", costly
    )
    return joined.withColumn(column, coalesce("_next", column)).select(*df.columns)


def _find_representatives(
    edges: DataFrame, seed: int, links_per_chunk: int
) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): the lowest-hashed node connected to it in any chunk."""

    # Both helpers are nested so that they are serialized with the task; executors do not need the package installed.
    def contract(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.DataFrame(
            {
                "node": pd.concat([chunk["a"], chunk["b"]]),
                "rank": pd.concat([chunk["ra"], chunk["rb"]]),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values("rank")
        node_ids = pd.Index(nodes["node"])
        ranks = nodes["rank"].to_numpy()
        a = node_ids.get_indexer(chunk["a"])
        b = node_ids.get_indexer(chunk["b"])
        root = np.arange(len(node_ids))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        return pd.DataFrame(
            {"node": node_ids, "leader": node_ids[root], "rank": ranks[root]}
        )

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            for start in range(0, len(batch), links_per_chunk):
                buffer.append(batch[start : start + links_per_chunk])
                if sum(map(len, buffer)) >= links_per_chunk:
                    yield contract(pd.concat(buffer))
                    buffer = []
        if buffer:
            yield contract(pd.concat(buffer))

    node_type = dict(edges.dtypes)["a"]
    ranked_edges = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"r{endpoint}") for endpoint in "ab"),
    )
    chunk_representatives = ranked_edges.mapInPandas(
        contract_chunks, f"node {node_type}, leader {node_type}, rank long"
    )
    return chunk_representatives.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )
