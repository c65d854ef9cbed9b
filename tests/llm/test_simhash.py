"""Tests that SimHash groups are the connected components of all pairs within the Hamming distance threshold."""

import re
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.bk_tree import Forest
from tallyhouse.llm.simhash import (
    compute_block_masks,
    find_near_duplicate_groups,
    remove_near_duplicates,
    find_spanning_edges,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.tables import settings, values

LONG_TEXT = generate_text(1, 50_000)
EDGE_CASE_ROWS = [
    *((5, None), (6, ""), (None, " \t")),
    *((8, "Two  WORDS", "b"), (8, "Two  WORDS", "a"), (9, "two words")),
    *(
        (2, LONG_TEXT),
        (1, LONG_TEXT + " and more"),
        (3, LONG_TEXT[:5000] + generate_text(2, 50_000)),
    ),
    *((3, "a b c d e"), (None, "no id at all")),
]


def flip_random_bits(value: int, rng: Random, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_sample_matches_brute_force(spark, sample, sample_rows):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in sample_rows("documents")
    }
    groups = brute_force.hamming_components(fingerprints, 4)
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert values(queries.simhash_groups(spark, sample)) == expected


def test_sharding_large_near_duplicate_cluster_preserves_connectivity(spark):
    rng = Random(0)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [
        flip_random_bits(centre, rng, rng.randint(1, 5)) for _ in range(400)
    ]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints[:200] + fingerprints[600:]),
                rng,
                rng.choice([4, 5]),
            )
        )
    signed_fingerprints = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    edges = values(
        find_spanning_edges(
            table(spark, "fingerprint long", zip(signed_fingerprints)),
            4,
            shard_size=120,
        )
    )
    assert brute_force.components(
        signed_fingerprints, edges
    ) == brute_force.hamming_components({fp: fp for fp in signed_fingerprints}, 4)


def test_connected_cluster_skips_redundant_shard_searches(spark):
    fingerprints = range(2**11)
    edges = values(
        find_spanning_edges(
            table(spark, "fingerprint long", zip(fingerprints)), 4, shard_size=128
        )
    )
    assert set(brute_force.components(set(fingerprints), edges).values()) == {0}
    assert len(edges) < 2 * len(fingerprints)


def test_chains_in_oversized_tree_are_connected_across_shards(spark):
    # Each step flips a bit in every block except the first, so only the first block's tree can find the edge.
    rng, fingerprints = Random(1), set()
    for _ in range(20):
        fingerprint = rng.getrandbits(60) & ~compute_block_masks(0, 4)[0]
        for _ in range(15):
            fingerprint ^= sum(
                1 << rng.randrange(block, 60, 5) for block in range(1, 5)
            )
            fingerprints.add(fingerprint)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges = values(
            find_spanning_edges(
                table(spark, "fingerprint long", zip(fingerprints)), 4, shard_size=40
            )
        )
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components({fp: fp for fp in fingerprints}, 4)


def test_assigns_groups_to_edge_case_rows(spark):
    result_rows = find_near_duplicate_groups(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected_groups = [5, 5, 5, 8, 8, 8, 1, 1, 3, 3, None]
    expected = [
        (row[0], brute_force.simhash(row[1]), group)
        for row, group in zip(EDGE_CASE_ROWS, expected_groups)
    ]
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in result_rows
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    deduplicated_rows = remove_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected = [EDGE_CASE_ROWS[i][:2] for i in (0, 3, 7, 8, 9, 10)]
    assert sorted((row[:2] for row in deduplicated_rows), key=str) == sorted(
        expected, key=str
    )
    assert_columns_preserved(deduplicated_rows)


def test_deduplication_shuffles_text_column_once(spark, tmp_path, capsys):
    documents(spark, EDGE_CASE_ROWS[:6]).write.parquet(str(tmp_path / "docs"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remove_near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).explain(
            "formatted"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 4, 30, 63])
def test_bk_tree_search_finds_all_values_with_same_key_within_radius(radius):
    rng = Random(radius)
    fingerprints = np.array(
        [
            2**64 - 1,
            *{flip_random_bits(0, rng, rng.choice([0, 2, 3, 30])) for _ in range(500)},
        ],
        np.uint64,
    )
    keys = (np.bitwise_count(fingerprints) % 2).astype(np.int64)
    forest = Forest.build(keys, fingerprints)
    matches = [
        hit
        for probes, nodes in forest.search(keys, fingerprints, radius)
        for hit in zip(probes, forest.values[nodes])
    ]
    expected_mask = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ) & (keys[:, None] == keys)
    assert sorted(matches) == sorted(
        (probe, fingerprints[match_index])
        for probe, match_index in np.argwhere(expected_mask)
    )


@pytest.mark.parametrize(
    ("fingerprints", "trees"), [(0, 5), (10**7, 15), (10**10, 35), (10**12, 70)]
)
def test_near_duplicate_fingerprints_share_a_tree_at_any_corpus_size(
    fingerprints, trees
):
    masks = compute_block_masks(fingerprints, 4)
    rng = Random(0)
    assert len(masks) == trees
    for differing_bits in (flip_random_bits(0, rng, 4) for _ in range(2000)):
        assert any(mask & differing_bits == 0 for mask in masks)
