import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash

from strandwise.llm import jobs, simhash
from strandwise.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 3))
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_report_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        collect_sorted_rows(
            jobs.load(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
    assert_same_rows(jobs.simhash_groups(spark, data_dir), expected_hex)


def test_deduplicates_edge_cases_and_large_duplicate_groups(spark):
    near_duplicates = [
        (100 + i, f"{prose(9, 400)} {prose(i, i % 7)}") for i in range(40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *[(200 + i, prose(10)) for i in range(40)],
    ]
    expected = reference_groups(rows)
    actual = collect_sorted_rows(
        simhash.near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual],
        expected,
    )

    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    fingerprints = {fingerprint for _, fingerprint, _ in expected}
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 3))
    representatives = [
        (doc_id, min(components[reference_fingerprint(text)]))
        for doc_id, text, *_ in collect_sorted_rows(deduplicated_df)
    ]
    assert_same_rows(
        representatives,
        {(root, min(components[fingerprint])) for _, fingerprint, root in expected},
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("distance", [1, 3, 7])
def test_spanning_links_match_all_pairs_components_with_split_shards(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "PART_FINGERPRINTS", 16)
    monkeypatch.setattr(simhash, "PAIRS_PER_SLICE", 3000)
    rng, fingerprints = random.Random(distance), set()
    for num_variants in [200, *[2] * 150]:
        centre = rng.getrandbits(64)
        flips = [
            rng.sample(range(8), rng.choice([1, distance, distance + 1]))
            for _ in range(num_variants)
        ]
        fingerprints |= {
            centre,
            *[
                centre ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices)
                for byte_indices in flips
            ],
        }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    edges = collect_sorted_rows(
        simhash.spanning_links(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("fingerprints", [0, 5 * 10**10, 10**13])
@pytest.mark.parametrize("distance", range(8))
def test_every_near_pair_shares_a_shard(distance, fingerprints):
    masks = simhash.shard_masks(distance, fingerprints)
    for changed_bytes in combinations(range(8), distance):
        assert any(
            mask & sum(0xFF << 8 * i for i in changed_bytes) == 0 for mask in masks
        )


@pytest.mark.parametrize(
    ("fingerprints", "copies"),
    [(4 * 10**9, 8), (5 * 10**10, 14), (10**12, 14), (10**13, 56)],
)
def test_shard_size_stays_bounded_as_corpus_grows(fingerprints, copies):
    masks = simhash.shard_masks(3, fingerprints)
    assert len(masks) == copies
    assert all(
        fingerprints >> (mask % 2**64).bit_count() < simhash.PART_FINGERPRINTS
        for mask in masks
    )


def test_salting_hub_nodes_preserves_components(spark):
    edges = [
        *[(999, neighbour) for neighbour in range(500, 600)],
        *[(neighbour, 7) for neighbour in range(599, 700)],
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "parent"]))
    assert_same_rows(
        connected_components(edges_df, hub_links=10),
        [(node, 7) for node in [*range(500, 700), 999]],
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 400)),
        *[(999, neighbour) for neighbour in range(500, 600)],
    ]
    edges_table = pa.table(
        {"node": [max(edge) for edge in edges], "parent": [min(edge) for edge in edges]}
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges_table)), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).count() == 0
