import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reviewtide.llm import components, golay, simhash
from reviewtide.llm.components import connected_components, find_local_roots
from reviewtide.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from reviewtide.llm.tasks import settle
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    sorted_rows,
    edge_case_documents,
    generate_prose,
)
from tests.support import executed_plan


def reference_fingerprint(text):
    words = corpora.split_words(corpora.lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_close_pairs(values, max_distance=3):
    return [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def generate_near_duplicates():
    """Yield copies of one text with up to five words replaced, so that they form chains of near-duplicates."""
    rng = random.Random(0)
    words = generate_prose(10, 400).split()
    for doc_id in range(100, 180):
        mutated = list(words)
        for _ in range(rng.randint(0, 5)):
            mutated[rng.randrange(len(words))] = f"new{rng.random()}"
        yield doc_id, " ".join(mutated)


def test_nearby_indices_match_codewords_of_segment_and_single_bit_flips():
    segments = np.random.default_rng(0).integers(1 << 23, size=2_000)
    neighbours = segments[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    for expected, actual in zip(
        golay.codeword_index(neighbours), golay.nearby_indices(segments)
    ):
        assert set(expected) == set(actual) and len(set(actual)) in (1, 6)


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(64), count)
    ]
    base = random.Random(seed).getrandbits(64)
    base_keys, _ = golay.fuzzy_keys(np.array([base], np.uint64).view(np.int64))
    keys, row_indices = golay.fuzzy_keys(
        np.array([base ^ mask for mask in masks], np.uint64).view(np.int64)
    )
    assert len(set(row_indices[np.isin(keys, base_keys)])) == len(masks)


def test_random_fingerprints_have_few_key_collisions():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 20


def test_clusters_match_all_pairs_reference(spark):
    documents = [*edge_case_documents(), *generate_near_duplicates()]
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    roots = reference_component_roots(
        set(fingerprints), find_close_pairs(set(fingerprints))
    )

    def get_cluster_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(documents, fingerprints)
            if roots[other] == roots[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, value, get_cluster_id(value))
        for (doc_id, _), value in zip(documents, fingerprints)
    ]
    actual = near_duplicates(
        corpora.with_conflicting_columns(make_documents_df(spark, documents))
    ).collect()
    assert sorted_rows(
        (doc_id, value % 2**64, cluster) for doc_id, value, cluster in actual
    ) == sorted_rows(expected)
    assert len(set(roots.values())) < len(roots) - 10


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_skewed_bucket_preserves_components(spark, distance):
    rng = random.Random(distance)
    varying_bits = rng.sample(range(64), 22)
    values = {
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(0, 7))) - 2**63
        for _ in range(700)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = (
        find_near_duplicate_edges(fingerprints_df, distance, slice_size=8)
        .distinct()
        .collect()
    )
    assert reference_component_roots(values, edges) == reference_component_roots(
        values, find_close_pairs(values, distance)
    )


def test_keys_of_small_fingerprint_table_are_not_broadcast(spark):
    fingerprints_df = settle(
        spark.range(2_000).selectExpr("xxhash64(id DIV 2) ^ (id % 2) AS fingerprint")
    )
    edges_df = find_near_duplicate_edges(fingerprints_df).distinct()
    assert "Broadcast" not in executed_plan(edges_df)
    assert edges_df.count() == 1_000


def test_clustering_does_not_broadcast(spark, monkeypatch):
    plans = []
    for module in (simhash, components):
        monkeypatch.setattr(
            module, "settle", lambda df: plans.append(executed_plan(df)) or settle(df)
        )
    clusters_df = near_duplicates(make_documents_df(spark, generate_near_duplicates()))
    assert any(
        "Join" in plan for plan in plans
    ), "the family should need a round of star steps"
    plans.append(executed_plan(clusters_df))
    assert not [
        line for plan in plans for line in plan.splitlines() if "Broadcast" in line
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, leaf) for leaf in range(1_000, 1_300)],
        (9_000, 9_000),
    ]
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

    left, right = np.array(edges).T + 500
    assert all(
        find_local_roots(10_000, left, right)[node + 500] == root + 500
        for node, root in expected.items()
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        corpora.with_conflicting_columns(
            make_documents_df(spark, edge_case_documents())
        )
    ).cache()
    ids = [row.doc_id for row in deduplicated_df.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted(
        [-5, 1, 4, 5, 6, 7, 7, 9, 10, 11, None], key=str
    )
    corpora.assert_columns_preserved(deduplicated_df, set())


def test_deduplication_broadcasts_only_fingerprint_edges(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        simhash, "settle", lambda df: plans.append(executed_plan(df)) or settle(df)
    )
    drop_near_duplicates(make_documents_df(spark, generate_near_duplicates()))
    broadcast_joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert plans and all("LeftOuter" in line for line in broadcast_joins)


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        near_duplicates(make_documents_df(spark, [(1, "a")]), max_distance=4)
