"""Test SimHash fingerprints, the byte index and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from airshed.llm.byte_index import link_fingerprints
from airshed.llm.components import find_connected_components
from airshed.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from airshed.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    is_close = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[i], fingerprints[j]) for i, j in np.argwhere(is_close)]


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = list({fingerprint for _, fingerprint in doc_fingerprints})
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return Counter(
        (doc_id, f"{fingerprint:016x}", min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        generate_prose(seed, 600) + f" tail{i}" for seed in range(3) for i in range(15)
    ]
    duplicates = [
        generate_prose(7),
        generate_prose(7).upper(),
        generate_prose(7).replace(" ", " \t"),
    ] * 40
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *duplicates,
        generate_prose(8, 40_000),
        *(generate_prose(seed) for seed in range(10, 30)),
    ]
    random.Random(0).shuffle(texts)
    edge_case_id_rows = [
        (None, generate_prose(7)),
        (None, generate_prose(40)),
        (-1, generate_prose(41)),
        (-1, generate_prose(41)),
        (-1, generate_prose(42)),
    ]
    return [*enumerate(texts), *edge_case_id_rows]


def test_groups_match_brute_force_on_edge_cases(spark, rows, either_layout):
    expected = brute_force_near_dedup(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    result = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == expected


def test_keeps_exactly_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    result = drop_near_duplicates(docs)
    retained_rows = Counter(
        (row.doc_id, f"{reference_simhash(row.text):016x}") for row in result.collect()
    )
    assert retained_rows == Counter(
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_id in brute_force_near_dedup(rows)
        if doc_id == min_id
    )
    assert result.dtypes == docs.dtypes


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(2, 2_048), (2, 30), (3, 500)]
)
def test_byte_index_components_match_brute_force(spark, max_distance, shard_rows):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(300):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            for n_flips in range(5)
        }
    # A third of all fingerprints differ only in a few bit positions, simulating a large near-duplicate cluster.
    varying_bits = rng.sample(range(64), 20)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(1, 6)))
        for _ in range(1_200)
    }
    signed = [fingerprint - 2**63 for fingerprint in fingerprints]

    df = create_small_df(
        spark, [(fingerprint,) for fingerprint in signed], "fingerprint long"
    )
    edges = link_fingerprints(df, max_distance, shard_rows).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(
        signed, find_pairs_within_distance(signed, max_distance)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (-5, -9),
        (-9, -5),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(roots) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
