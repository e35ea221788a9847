"""Test SimHash grouping against pure-Python fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from marketbars.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

BASE = generate_text("base", 400)
DOCUMENTS = [
    *((i, generate_text(i, 50)) for i in range(20)),
    *((i, f"{BASE} {generate_text(i, i % 7)}") for i in range(20, 60)),
    *((i, generate_text("copy", 30)) for i in range(60, 90)),
    (90, "Only  THREE\nwords"),
    (91, "only three words"),
    (92, "two shingles make ties here"),
    (None, generate_text("copy", 30).upper()),
    *make_edge_case_documents(long_words=300_000),
]


def brute_force_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in DOCUMENTS
    ]
    distinct = {fp for _, fp in fingerprints}
    components = find_connected_components(
        distinct, find_near_duplicate_pairs(distinct, 4)
    )
    docs_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_groups_match_brute_force(spark, expected):
    rows = find_near_duplicate_groups(documents(spark, DOCUMENTS)).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in rows
    ) == sort_rows(expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, expected):
    docs_df = documents(spark, DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # Two unrelated documents share ID 9005, so it represents two groups.
    representative_ids = [*{row[2:] for row in expected}, (9005,)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        representative_ids
    )


@pytest.mark.parametrize("distance, block_size", [(4, 1024), (4, 8), (7, 16)])
def test_spanning_edges_preserve_connected_components(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [150, *[2] * 150]:
        centre = rng.getrandbits(64)
        fingerprints.add(centre)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                range(64), rng.randint(distance - 1, distance + 1)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [fp - 2**63 for fp in fingerprints]
    df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, distance, block_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance, free_bits", [(0, 12), (1, 14), (4, 26)])
def test_components_are_preserved_when_fingerprints_share_a_segment(
    spark, distance, free_bits
):
    rng = random.Random(distance)
    fingerprints = [*{rng.getrandbits(free_bits) - 2**63 for _ in range(1500)}]
    df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, distance).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
