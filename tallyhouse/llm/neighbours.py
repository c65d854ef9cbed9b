"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Input rows need ``vec_id`` and ``embedding``; other columns are ignored. A row is excluded, as both query and
candidate, if its id is null or its vector is null, empty, all zeros, or contains a null or non-finite
value. Rows are deduplicated by id, keeping the smallest vector in sort order. Only vectors of the same
dimension are compared. The result is empty if there are no queries or no candidates.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges, run_lengths, slices
from tallyhouse.llm.frames import attach, materialize_large_rows, pack_row, unpack_array
from tallyhouse.llm.hnsw import NO_NODE, Graph, scale_to_float32
from tallyhouse.operators.ranking import first_per_key, top_n_per_key
from tallyhouse.storage.scratch import materialize

_SHARD_SCHEMA = (
    "dimension int, shard long, vectors binary, links binary, ids binary, copies binary"
)
# Batch size for exact rescoring, measured in candidate vector components.
_SCORE_BATCH_SIZE = 2**20


class VectorIndex(NamedTuple):
    """Sharded HNSW index: ``shards`` stores one row of flat arrays per graph, ``layout`` the shards per dimension."""

    shards: DataFrame
    layout: DataFrame
    degree: int


def build_index(
    df: DataFrame, shard_rows: int = 8192, degree: int = 16, breadth: int = 64
) -> VectorIndex:
    """Index all valid rows, hash-partitioned by id into shards of about ``shard_rows`` rows.

    Each node has between ``degree`` and ``2 * degree`` neighbours, selected from ``breadth`` candidates.
    Duplicate vectors within a shard share one node, so they cannot displace a node's other neighbours.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    assigned, layout = _assign_partitions(_prepare_vectors(df), shard_rows, "shard")
    # Building a graph is expensive relative to its input size, so stop Spark from coalescing many into one task.
    num_partitions = 2 * (layout.agg(F.sum("shards")).first()[0] or 1)
    by_shard = assigned.repartition(num_partitions, "dimension", "shard").groupBy(
        "dimension", "shard"
    )
    shards = by_shard.applyInArrow(
        lambda shard: _build_shard(shard, degree, breadth), _SHARD_SCHEMA
    )
    return VectorIndex(materialize_large_rows(shards, "vector-index"), layout, degree)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    breadth: int = 128,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``count`` neighbours.

    The query's own id is excluded; if fewer than ``count`` other rows exist, all are returned. The score is
    the double-precision inner product, with ties broken by ascending id. Queries run against every shard in
    blocks of about ``block_rows``. The search is approximate: a larger ``breadth`` is slower but improves recall.
    """
    assigned, layout = _assign_partitions(
        _prepare_vectors(queries), block_rows, "block"
    )
    blocks = assigned.groupBy("dimension", "block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    blocks = blocks.join(index.layout, "dimension").withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    shards = index.shards.join(layout, "dimension").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )

    num_tasks = (
        layout.join(index.layout, "dimension")
        .agg(F.expr("sum(blocks * shards)"))
        .first()[0]
        or 1
    )
    num_tasks = min(
        num_tasks, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    join_keys = ["dimension", "shard", "block"]
    joined = shards.repartition(num_tasks, *join_keys).join(
        blocks.repartition(num_tasks, *join_keys), join_keys
    )
    search = partial(_search_shards, index.degree, count, max(breadth, count + 1))
    candidates = joined.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = top_n_per_key(
        candidates, ["query_id"], "score DESC, vec_id", count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    valid = typed.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped = first_per_key(valid, ["vec_id"], "embedding")
    return materialize(deduped.withColumn("dimension", F.size("embedding")), "vectors")


def _assign_partitions(
    vectors: DataFrame, partition_size: int, part_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with a partition id in ``part_col``, and the partition count for each dimension."""
    num_partitions = F.ceil(F.count("*") / partition_size).alias(f"{part_col}s")
    layout = materialize(
        vectors.groupBy("dimension").agg(num_partitions), "vector-layout"
    )
    joined = attach(vectors, layout, dimension=F.col("dimension"))
    return (
        joined.withColumn(part_col, F.pmod(F.xxhash64("vec_id"), f"{part_col}s")).drop(
            f"{part_col}s"
        ),
        layout,
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _build_shard(table: pa.Table, degree: int, breadth: int) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    distinct, inverse = np.unique(
        _to_matrix(table["embedding"].combine_chunks()), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[permutation]
    node_ids = np.argsort(permutation)[inverse.ravel()]
    arrays = {
        "vectors": vectors,
        "links": Graph.build(vectors, degree, breadth).links,
        "ids": ids[np.lexsort((ids, node_ids))],
        "copies": np.bincount(node_ids),
    }
    return pack_row(table.select(["dimension", "shard"]), arrays)


def _search_shards(
    degree: int, count: int, breadth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = unpack_array(batch, "ids", row, np.int64)
            copies = unpack_array(batch, "copies", row, np.int64)
            vectors = unpack_array(batch, "vectors", row, np.float64).reshape(
                len(copies), -1
            )
            graph = Graph(
                scale_to_float32(vectors),
                unpack_array(batch, "links", row, np.int32),
                degree,
            )
            block = batch["queries"][row].values
            query_ids = block.field("vec_id").to_numpy()
            queries = _to_matrix(block.field("embedding"))
            candidates = graph.search(queries, breadth)
            for chunk in slices(
                np.full(len(queries), breadth * vectors.shape[1]), _SCORE_BATCH_SIZE
            ):
                query, rank = np.nonzero(candidates[chunk] != NO_NODE)
                nodes = candidates[chunk][query, rank]
                scores = (queries[chunk][query] * vectors[nodes]).sum(axis=1)
                # Ties are broken by ascending id, so only a node's first count + 1 ids can reach the top k.
                n_ids = np.minimum(copies[nodes], count + 1)
                vec_ids = ids[concat_ranges(counts_to_offsets(copies)[nodes], n_ids)]
                yield _select_top_k(
                    np.repeat(query_ids[chunk][query], n_ids),
                    vec_ids,
                    np.repeat(scores, n_ids),
                    count,
                )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, count: int
) -> pa.RecordBatch:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    candidate_counts = run_lengths(query_ids[order])
    top_idx = order[
        concat_ranges(
            counts_to_offsets(candidate_counts)[:-1],
            np.minimum(candidate_counts, count),
        )
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[top_idx],
            "vec_id": vec_ids[top_idx],
            "score": scores[top_idx],
        }
    )
