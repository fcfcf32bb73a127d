"""Test nearest neighbour search with one-bit quantization against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.tables import read_rows
from vacancylake.llm import neighbours
from vacancylake.llm.neighbours import (
    SearchOptions,
    build_index,
    estimate_distances,
    search,
)
from vacancylake.llm.queries import nearest_embeddings
from vacancylake.sources.tables import create_small_table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_nearest(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(matrix - np.array(vectors[query_id], np.float64)).sum(axis=1)
        )
        top_k = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        results += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    pairs = [
        {(query, neighbour, distance) for query, _, neighbour, distance in rows}
        for rows in (actual, expected)
    ]
    assert len(actual) == len(expected)
    return len(pairs[0] & pairs[1]) / len(expected)


def test_recall_and_exact_distances_on_sample_data(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_dir, "embeddings")
    }
    expected = reference_nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert recall(nearest_embeddings(spark, large_dir).collect(), expected) >= 0.99


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 24)) * rng.lognormal(0, 1, (1500, 1)) + 50
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_small_table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(df, list_rows=300)
    options = SearchOptions(recall=1, block_values=4800)
    actual = sorted(
        map(tuple, search(index, df.filter("vec_id % 5 = 0"), options).collect())
    )
    expected = reference_nearest(vectors, range(0, 1500, 5))
    assert recall(actual, expected) >= 0.99
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]


@pytest.mark.parametrize(("topic_spread", "most_probes"), [(0, 45), (5, 5)])
def test_probe_count_adapts_to_data_distribution(
    spark, monkeypatch, topic_spread, most_probes
):
    rng = np.random.default_rng(3)
    scan = neighbours._scan
    probe_counts = []
    monkeypatch.setattr(
        neighbours, "_scan", lambda *args: probe_counts.append(args[3]) or scan(*args)
    )
    centroids = topic_spread * rng.standard_normal((30, 32))
    vectors = dict(
        enumerate(
            (rng.choice(centroids, 5000) + rng.standard_normal((5000, 32))).tolist()
        )
    )
    df = create_small_table(spark, vectors.items(), VECTORS_SCHEMA)
    actual = search(
        build_index(df, list_rows=100), df.filter("vec_id % 10 = 0")
    ).collect()
    assert recall(actual, reference_nearest(vectors, range(0, 5000, 10))) >= 0.95
    assert probe_counts[0] == 50 and probe_counts[1] <= most_probes


def test_error_bounds_hold_and_prune_most_candidates(spark):
    matrix = np.random.default_rng(2).standard_normal((4020, 64))
    index = build_index(
        create_small_table(spark, enumerate(matrix[20:].tolist()), VECTORS_SCHEMA)
    )
    estimated = estimate_distances(
        index.quantizer, matrix[:20], index.entries.orderBy("id").toArrow(), 3.0
    )
    for query, (estimates, error_bounds) in zip(matrix[:20], estimated, strict=True):
        exact = np.square(matrix[20:] - query).sum(axis=1)
        assert np.mean(abs(estimates - exact) <= error_bounds) > 0.99
        assert np.mean(estimates - error_bounds <= np.sort(exact)[9]) < 0.1


def test_ignores_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, -1.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    df = create_small_table(
        spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    ).withColumn("id", lit("clash"))
    assert sorted(map(tuple, search(build_index(df), df).collect())) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


def test_handles_all_vectors_equal_to_centroid(spark):
    df = create_small_table(spark, [(n, [2.0, 2.0]) for n in range(30)], VECTORS_SCHEMA)
    actual = search(
        build_index(df), df.filter("vec_id = 1"), SearchOptions(k=3)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]
