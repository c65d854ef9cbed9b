"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

Hamming distances between 64-bit fingerprints concentrate around 32, so searching one global tree would
visit many of its nodes. However, if fingerprints are split into blocks, two that differ in ``k`` bits
differ in at most ``k`` blocks. A small tree is therefore built for each combination of blocks and their
values, and each fingerprint probes only the trees it belongs to. No match is missed.

Trees are grouped into shards, and a shard skewed by a large near-duplicate cluster is split into partitions.
Every fingerprint first probes its own partition. Each task reduces the edges it finds to one per fingerprint,
and these are merged into connected components. This pass already connects most of a cluster, and further
edges within a component would be redundant. Only the outliers, which lie outside the largest
component of their tree, then probe the other partitions.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import segment_ids
from tallyhouse.llm.bk_tree import Forest
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    attach,
    materialize_large_rows,
    pack_row,
    unique_column_name,
    unpack_array,
)
from tallyhouse.llm.shingles import hash_shingles
from tallyhouse.llm.text import map_texts
from tallyhouse.storage.scratch import materialize

# Blocks are added until the expected number of unrelated fingerprints per tree is at most _TREE_SIZE,
# unless that would exceed _MAX_TREES_PER_FINGERPRINT.
_TREE_SIZE, _MAX_TREES_PER_FINGERPRINT = 512, 128

_PROBE_SCHEMA = "shard long, part long, probe_keys binary, probes binary"
_PARTITION_SCHEMA = f"{_PROBE_SCHEMA}, keys binary, values binary, edges binary"


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in more than half of the shingle hashes.

    Ties resolve to 0. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Rows are connected if their full-text fingerprints differ in at most ``max_distance`` bits, so all
    texts with no words form one group. Every input row is returned, including duplicate rows and rows with
    duplicate or null ids; ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input gives an empty result. ``shard_size`` is the approximate maximum number of
    fingerprints a task indexes at once and does not affect the result.
    """
    assignments = _assign_groups(docs, shingle_words, max_distance, shard_size)
    component_ids = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return attach(assignments, component_ids, group=F.col("group")).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 8192,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by hashes of the text and other columns.
    Rows are shuffled once, and each task drops its exact duplicates before the shuffle.
    """

    def build_join_key(text_hash: Column) -> Column:
        # Use a string key: Spark would cast a struct for the join, causing another shuffle after the window.
        return F.concat_ws(" ", text_hash, "doc_id")

    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    groups = _assign_groups(docs, shingle_words, max_distance, shard_size).groupBy(
        "group"
    )
    canonical = groups.agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    ).select("first.*")
    canonical_keys = canonical.select(build_join_key(F.col("text_hash")).alias(key_col))

    tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    keyed = docs.withColumns(
        {key_col: build_join_key(F.xxhash64("text")), rank_col: tiebreaker}
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.where(F.col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return fingerprint edges (``left``, ``right``) with the same connected components as the full match graph.

    ``fingerprints`` is read several times, so materialize it first.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct = fingerprints.select("fingerprint").distinct()
    num_fingerprints = distinct.count()
    masks = compute_block_masks(num_fingerprints, max_distance)
    # Shards are half full on average, so only those with an oversized tree need to be split.
    num_shards = max(1, math.ceil(2 * num_fingerprints * len(masks) / shard_size))
    keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    entries = distinct.withColumn("key", F.explode(keys)).withColumn(
        "shard", F.pmod("key", num_shards)
    )
    partitions = materialize_large_rows(
        _group_by_partition(entries, shard_size).applyInArrow(
            _build_partition, _PARTITION_SCHEMA
        ),
        "bk-trees",
    )

    def search(probes: DataFrame, partition_expr: str) -> DataFrame:
        routed_probes = probes.selectExpr(
            "shard",
            "part AS origin",
            f"{partition_expr} AS part",
            "probe_keys",
            "probes",
        )
        # Spark broadcasts the trees if their stored size is below the broadcast threshold; otherwise it shuffles them.
        searches = routed_probes.join(
            partitions.select("shard", "part", *Forest._fields), ["shard", "part"]
        )
        repartitioned = searches.repartition("shard", "part", "origin")
        return repartitioned.mapInArrow(
            partial(_search_partitions, max_distance), "left long, right long"
        )

    local_edges = search(partitions, "part")
    if partitions.where("part > 0").isEmpty():
        return local_edges
    split_shards = materialize(
        partitions.where("part > 0")
        .groupBy("shard")
        .agg(F.max("part").alias("last_part")),
        "shards",
    )
    components = materialize(
        connected_components(local_edges, "left", "right"), "components"
    )
    outliers = materialize(
        _exclude_largest_component(
            entries.join(split_shards, "shard", "left_semi"), components
        ),
        "strays",
    )
    probes = (
        _group_by_partition(outliers, shard_size)
        .applyInArrow(_pack_probes, _PROBE_SCHEMA)
        .join(split_shards, "shard")
    )
    return search(probes, "explode(sequence(0, last_part))").union(
        components.select("node", "component")
    )


def compute_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two values within ``max_distance`` are equal under at least one mask."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _TREE_SIZE * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TREES_PER_FINGERPRINT
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``group`` (its component's min fingerprint)."""
    hashes = [
        F.xxhash64("text").alias("text_hash"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    ]
    fingerprints = materialize(docs.select("doc_id", *hashes), "fingerprints")
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, shard_size), "left", "right"
    )
    return _with_group(fingerprints, components)


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = attach(df, components, node=F.col("fingerprint"))
    return joined.withColumn("group", F.coalesce("component", "fingerprint")).drop(
        "component"
    )


def _group_by_partition(entries: DataFrame, shard_size: int) -> GroupedData:
    """Group entries by ``shard`` and ``part``, hashing each shard into partitions of up to about ``shard_size``."""
    counts = materialize(
        entries.groupBy("shard").agg(F.ceil(F.count("*") / shard_size).alias("parts")),
        "shards",
    )
    # Hashing the key too splits each of a cluster's trees differently, so one tree's partitions connect another's.
    part = F.pmod(F.xxhash64("key", "fingerprint"), "parts")
    return (
        attach(entries, counts, shard=F.col("shard"))
        .withColumn("part", part)
        .drop("parts")
        .groupBy("shard", "part")
    )


def _exclude_largest_component(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return entries outside their key's largest component. Every cross-component edge has one as an endpoint."""
    members = _with_group(entries, components)
    sizes = members.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    return (
        attach(members, largest, key=F.col("key"))
        .where("group != largest")
        .select(entries.columns)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, counts = hash_shingles(texts, shingle_words)
    # A histogram per byte takes an eighth as many steps as counting each bit separately.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = segment_ids(counts) * 256
    columns = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bin_offsets + byte, None, 256 * len(texts)).reshape(-1, 256)
        @ bit_table
        for byte in columns
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)
    )


def _extract_probes(entries: pa.Table) -> dict[str, np.ndarray]:
    return {
        "probe_keys": entries["key"].to_numpy(),
        "probes": entries["fingerprint"].to_numpy().view(np.uint64),
    }


def _pack_probes(entries: pa.Table) -> pa.Table:
    return pack_row(entries.select(["shard", "part"]), _extract_probes(entries))


def _build_partition(entries: pa.Table) -> pa.Table:
    probes = _extract_probes(entries)
    return pack_row(
        entries.select(["shard", "part"]),
        probes | Forest.build(*probes.values())._asdict(),
    )


def _search_partitions(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            keys, probe_keys = (
                unpack_array(batch, name, row, np.int64)
                for name in ("keys", "probe_keys")
            )
            values, edges, probes = (
                unpack_array(batch, name, row, np.uint64)
                for name in ("values", "edges", "probes")
            )
            members, inverse = np.unique(
                np.concatenate([probes, values]).view(np.int64), return_inverse=True
            )
            matches = Forest(keys, values, edges).search(probe_keys, probes, radius)
            roots = members[
                _find_roots(
                    len(members),
                    (
                        (inverse[probe], inverse[len(probes) + node])
                        for probe, node in matches
                    ),
                )
            ]
            yield pa.record_batch(
                {"left": members[roots != members], "right": roots[roots != members]}
            )


def _find_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run union-find over batches of edges and return the smallest node index in each node's component."""
    root = np.arange(num_nodes)
    for left, right in edge_batches:
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
    return root
