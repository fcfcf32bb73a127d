"""Test pairwise-bisector clustering against brute-force k-means using arbitrary-precision integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import write_corpus
from tests.tables import read_rows
from vacancylake.llm.clustering import (
    ClusterOptions,
    PairwiseBisectors,
    assign_clusters,
    fit_centroids,
)
from vacancylake.llm.queries import cluster_embeddings
from vacancylake.sources.tables import create_small_table


def nearest(point, centroids):
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_clustering(rows):
    valid_vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in rows
        if len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    candidates = [
        (vec_id is None, hashlib.sha256(f"3:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in valid_vectors
    ]
    centroids = [point for *_, point in sorted(candidates)[:8]]
    for _ in range(10):
        members = [[] for _ in centroids]
        for _, point in valid_vectors:
            members[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(points) for xs in zip(*points)] or previous
            for points, previous in zip(members, centroids)
        ]

    def null_on_overflow(value):
        return value if value < 2**63 else None

    assignments = [
        (vec_id, *nearest(point, centroids)) for vec_id, point in valid_vectors
    ]
    inertias = [
        sum(distance for _, distance, cluster in assignments if cluster == n)
        for n in range(len(centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return Counter(
        (
            vec_id,
            cluster,
            null_on_overflow(distance),
            null_on_overflow(inertias[cluster]),
            null_on_overflow(sum(inertias)),
            digests[cluster],
        )
        for vec_id, distance, cluster in assignments
    )


def make_random_vectors(count, stddev=1.0):
    rng = random.Random(count)
    return [(n, [rng.gauss(0, stddev) for _ in range(64)]) for n in range(count)]


INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    *([1.0] * 63 + [value] for value in (None, math.nan, -math.inf)),
]

CASES = {
    "odd rows": [
        *make_random_vectors(30),
        *make_random_vectors(5),
        *make_random_vectors(5),
        (None, [0.0] * 64),
        *enumerate(INVALID_VECTORS, 100),
    ],
    "fewer vectors than clusters": make_random_vectors(3),
    "equal first centroids": [(n, [n % 2 - 0.5004] * 64) for n in range(40)],
    "beyond 64 bits": [
        *make_random_vectors(20, 1e9),
        (-1, [3e38] * 64),
        (-2, [-3e38] * 64),
    ],
}


@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=9),
    st.sampled_from([1, 2**29, 10**30]),
)
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    centroids, scale
):
    centroids = [[x * scale for x in centroid] for centroid in centroids]
    grid = [[x * scale, y * scale] for x in range(-4, 5) for y in range(-4, 5)]
    bisectors = PairwiseBisectors(centroids)
    points = bisectors.widened(np.array(grid))
    cluster_ids = bisectors.winners(points)
    assert list(zip(bisectors.distances(points, cluster_ids), cluster_ids)) == [
        nearest(point, centroids) for point in grid
    ]


def test_query_matches_brute_force(spark, sample_dir):
    result = cluster_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert Counter(map(tuple, result.collect())) == reference_clustering(
        read_rows(sample_dir, "embeddings")
    )


@pytest.mark.parametrize("case", CASES)
def test_edge_case_vectors_match_brute_force(spark, tmp_path, case):
    data_dir = write_corpus(spark, tmp_path, embeddings=CASES[case])
    actual = Counter(map(tuple, cluster_embeddings(spark, data_dir).collect()))
    assert actual == reference_clustering(read_rows(data_dir, "embeddings"))


def test_means_round_down_regardless_of_partitioning_and_extra_columns(spark):
    rows = [(1, [-1.0]), (2, [-2.0]), (3, [100.5]), (4, [103.0])]
    df = create_small_table(
        spark, rows, "vec_id int, embedding array<double>"
    ).repartition(3)
    df = df.withColumns(dict.fromkeys(["vector", "cluster", "distance"], lit("mine")))
    options = ClusterOptions(clusters=2, dimensions=1, scale=1)
    centroids = fit_centroids(df, options)
    assert sorted(centroids) == [[-2], [101]]
    actual = {
        row.vec_id: row.distance
        for row in assign_clusters(df, centroids, options).collect()
    }
    assert actual == {1: 1, 2: 0, 3: 1, 4: 4}


def test_rejects_too_many_bisectors():
    with pytest.raises(ValueError):
        ClusterOptions(clusters=100_000)
