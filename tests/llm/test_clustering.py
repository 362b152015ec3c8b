import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reviewtide.llm import clustering
from reviewtide.llm.clustering import cluster_embeddings
from reviewtide.llm.jobs import embedding_clusters
from reviewtide.llm.shallot import Bounds, Centroids, update_assignments
from tests.llm import corpora
from tests.llm.corpora import sorted_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, n_clusters, dimensions, rounds=10, seed=0):
    """Run Lloyd's algorithm with Python integers. Return (ID, cluster, squared distance) rows and the centroids."""
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        quantized_rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"))
    )
    centroids = [vector for _, vector in sorted_by_hash[:n_clusters]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in quantized_rows:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(x) // len(members) for x in zip(*members)] or prev
            for members, prev in zip(clusters, centroids)
        ]
    return [
        (vec_id, *reversed(find_nearest_centroid(vector)))
        for vec_id, vector in quantized_rows
    ], centroids


def make_vectors_df(spark, rows, partitions=3):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def random_rows(count, dimensions, seed=0):
    return list(
        enumerate(
            np.random.default_rng(seed)
            .normal(size=(count, dimensions))
            .astype(np.float32)
            .tolist()
        )
    )


def assert_matches_reference(result, rows, *k_means_args):
    expected, centroids = reference_k_means(rows, *k_means_args)
    assert result.centroids == centroids
    expected_assignments = [
        (*row, distance if distance < 2**63 else None) for *row, distance in expected
    ]
    assert sorted_rows(result.assignments.collect()) == sorted_rows(
        expected_assignments
    )
    assert result.inertias == [
        sum(row[2] for row in expected if row[1] == i) for i in range(len(centroids))
    ]
    assert result.sizes == [
        sum(row[1] == i for row in expected) for i in range(len(centroids))
    ]


@given(
    arrays(np.int64, (40, 2), elements=st.integers(-4, 4)),
    st.integers(1, 9).flatmap(
        lambda count: arrays(np.int64, (5, count, 2), elements=st.integers(-2, 2))
    ),
)
@settings(max_examples=300, deadline=None)
def test_assignments_match_brute_force_with_many_ties(vectors, centroid_shifts):
    bounds = Bounds.unknown(len(vectors))
    centroids = None
    for points in centroid_shifts.cumsum(axis=0):
        centroids = Centroids(points, centroids)
        update_assignments(vectors, bounds, centroids)
        squared_distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
        assert bounds.nearest.tolist() == squared_distances.argmin(axis=1).tolist()
        if len(points) > 1:
            nearest_distance, second_distance = np.sqrt(
                np.sort(squared_distances, axis=1)[:, :2].T
            )
            assert (bounds.upper >= nearest_distance).all() and (
                bounds.lower <= second_distance
            ).all()
            assert (bounds.second != bounds.nearest).all()


def test_pruning_skips_most_distance_computations():
    rng = np.random.default_rng(1)
    centres = rng.normal(scale=1_000, size=(64, 4))
    vectors = rng.normal(centres[rng.integers(64, size=5_000)], 80).astype(int)
    bounds = Bounds.unknown(len(vectors))
    centroids = Centroids(vectors[:64])
    distances_per_vector = []
    for _ in range(12):
        distances_per_vector.append(
            update_assignments(vectors, bounds, centroids) / len(vectors)
        )
        clusters = [vectors[bounds.nearest == i] for i in range(64)]
        centroids = Centroids(
            np.array([members.sum(axis=0) // len(members) for members in clusters]),
            centroids,
        )
    assert (
        distances_per_vector[0] < 64
        and max(distances_per_vector[1:]) < 8
        and distances_per_vector[-1] < 1
    )


@pytest.mark.parametrize(("partitions", "rounds"), [(1, 0), (5, 8)])
def test_matches_reference_k_means(spark, partitions, rounds):
    rows = random_rows(400, 5)
    assert_matches_reference(
        cluster_embeddings(make_vectors_df(spark, rows, partitions), 7, 5, rounds),
        rows,
        7,
        5,
        rounds,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
    ]
    large = [
        [2.0**127, -(2.0**127), 0.5],
        [2.0**126, -(2.0**127), 0.25],
        [2.0**22, 0.0, 0.0],
        [40.0, -32.0, -0.0],
    ]
    rows = (
        random_rows(30, 3) * 2
        + list(enumerate(invalid + large, 100))
        + [(None, [0.5, 0.5, 0.5]), (-1, [0.0] * 3)]
    )
    assert_matches_reference(
        cluster_embeddings(
            corpora.with_conflicting_columns(make_vectors_df(spark, rows)), 4, 3, 3
        ),
        rows,
        4,
        3,
        3,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5])], [(vec_id, [0.5]) for vec_id in range(9)]]
)
def test_handles_empty_input_and_too_few_or_identical_vectors(spark, rows):
    result = cluster_embeddings(make_vectors_df(spark, rows), 4, 1)
    assert result.assignments.dtypes == [
        ("vec_id", "bigint"),
        ("cluster", "int"),
        ("distance", "bigint"),
    ]
    assert_matches_reference(result, rows, 4, 1)


def test_recomputes_rounds_after_cache_eviction(spark, monkeypatch):
    original_aggregate = clustering._added_up

    def aggregate_and_unpersist(df, *shape):
        totals = original_aggregate(df, *shape)
        df.unpersist(blocking=True)
        return totals

    monkeypatch.setattr(clustering, "_added_up", aggregate_and_unpersist)
    rows = random_rows(100, 3)
    assert_matches_reference(
        cluster_embeddings(make_vectors_df(spark, rows, 2), 5, 3, 3), rows, 5, 3, 3
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assignments, centroids = reference_k_means(rows, 8, 64, seed=3)
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sorted_rows(embedding_clusters(spark, sample_dir).collect()) == sorted_rows(
        expected
    )
