"""Lloyd's k-means in exact integer arithmetic, using pairwise bisector tests to find the nearest centroid.

Centroid `b` is closer to `x` than centroid `a` if and only if `2 * dot(b - a, x) > |b|**2 - |a|**2`. These normals and
thresholds are precomputed for all pairs. Each centroid is then compared with the nearest one so far, so a vector needs
k - 1 sign tests, and only the distance to its nearest centroid is computed.

Each iteration reads the vectors without shuffling them, and each task emits one partial sum per cluster and dimension,
so uneven cluster sizes cause no skew. The sums are exact, so the result does not depend on partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, forall, lit, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import pickle_by_value
from vacancylake.sources.scratch import ScratchSpace

Centroids = list[list[int]]

# Maximum number of components across all pairwise normals, since every task holds them in memory.
_MAX_NORMAL_VALUES = 1 << 25

# Arbitrary-precision sums are split into signed digits of this many bits, which Spark sums as decimals.
_DIGIT_BITS = 62

_DIGITS_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "dimension": pa.int32(),
        "shift": pa.int32(),
        "digit": pa.int64(),
    }
)


@dataclass(frozen=True)
class ClusterOptions:
    """K-means settings. Vectors have `dimensions` components, each quantized to `floor(scale * component)`.

    The initial centroids are the `clusters` vectors with the smallest SHA-256 of `<seed>:<id>`, in hash order.
    They are updated for up to `rounds` iterations.
    """

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(f"unusable options: {self}")
        if math.comb(self.clusters, 2) * self.dimensions > _MAX_NORMAL_VALUES:
            raise ValueError(
                f"the bisectors of {self.clusters} centroids would not fit in a task"
            )


def fit_centroids(
    vectors: DataFrame,
    options: ClusterOptions = ClusterOptions(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Centroids:
    """Fit k-means on all valid vectors and return the final centroids.

    Each iteration replaces a centroid with the floored mean of its vectors; empty clusters keep their centroid.
    Rows are skipped if their vector is null, has the wrong length, or contains a null or non-finite component.
    Duplicate rows all count. When picking initial centroids, null ids sort last and equal ids are ordered by vector.
    With fewer vectors than clusters there is one centroid per vector, so an empty table returns none.
    """
    id_hash = sha2(concat(lit(f"{options.seed}:"), col("vec_id").cast("string")), 256)
    with ScratchSpace(vectors.sparkSession) as scratch:
        valid_vectors = scratch.keep(
            _filter_valid_vectors(vectors, options, id_col, vector_col)
        )
        seeds = (
            valid_vectors.orderBy(id_hash.asc_nulls_last(), "vector")
            .limit(options.clusters)
            .toArrow()
        )
        centroids = _quantize(seeds["vector"].combine_chunks(), options).tolist()
        for _ in range(options.rounds if centroids else 0):
            centroids, previous_centroids = (
                _update_centroids(valid_vectors, centroids, options),
                centroids,
            )
            if centroids == previous_centroids:
                break
        return centroids


def assign_clusters(
    vectors: DataFrame,
    centroids: Centroids,
    options: ClusterOptions = ClusterOptions(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the `vec_id`, nearest `cluster` and squared `distance` to that centroid for each valid vector.

    Ties go to the lowest cluster index. A distance that overflows int64 is null, but the cluster is still exact.
    Other columns are ignored, regardless of their names.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = PairwiseBisectors(centroids)
        for batch in batches:
            points = bisectors.widened(_quantize(batch["vector"], options))
            labels = bisectors.winners(points)
            distances = bisectors.distances(points, labels)
            overflow_mask = distances >= 2**63
            distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "cluster": labels, "distance": distances}
            )

    valid_vectors = _filter_valid_vectors(vectors, options, id_col, vector_col)
    return valid_vectors.mapInArrow(
        pickle_by_value(assign_batches),
        f"vec_id {dict(valid_vectors.dtypes)['vec_id']}, cluster int, distance bigint",
    )


class PairwiseBisectors:
    """Nearest-centroid search using the perpendicular bisectors of all pairs of `centroids`."""

    def __init__(self, centroids: Centroids):
        self._centroids = np.array(centroids, object)

    def widened(self, points: np.ndarray) -> np.ndarray:
        """Upcast `points` to arbitrary-precision integers if a bisector test or distance could overflow int64."""
        max_abs = max(
            int(np.abs(values).max(initial=0)) for values in (points, self._centroids)
        )
        return (
            points
            if 4 * max_abs**2 * points.shape[1] < 2**63
            else points.astype(object)
        )

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the nearest centroid index for each point from `widened`. Ties go to the lowest index."""
        labels = np.zeros(len(points), np.int32)
        bisectors = (
            self._unbounded_bisectors
            if points.dtype == object
            else self._machine_bisectors
        )
        for candidate, (normals, thresholds) in enumerate(bisectors, 1):
            labels[
                np.einsum("ij,ij->i", points, normals[labels]) > thresholds[labels]
            ] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance to the assigned centroid for each point from `widened`."""
        residuals = points - self._centroids.astype(points.dtype)[labels]
        return np.einsum("ij,ij->i", residuals, residuals)

    @cached_property
    def _machine_bisectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return _bisectors(self._centroids.astype(np.int64))

    @cached_property
    def _unbounded_bisectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return _bisectors(self._centroids)


def _bisectors(centroids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the normals and thresholds of each centroid after the first against all lower-indexed centroids."""
    sq_norms = (centroids * centroids).sum(axis=1)
    return [
        (2 * (centroids[i] - centroids[:i]), sq_norms[i] - sq_norms[:i])
        for i in range(1, len(centroids))
    ]


def _update_centroids(
    vectors: DataFrame, centroids: Centroids, options: ClusterOptions
) -> Centroids:
    """Run one iteration and return the new centroids. Cluster sizes are accumulated as an extra dimension."""
    shape = len(centroids), options.dimensions + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = PairwiseBisectors(centroids)
        sums = np.zeros(shape, object)
        for batch in batches:
            points = bisectors.widened(_quantize(batch["vector"], options))
            labels = bisectors.winners(points)
            for cluster in np.unique(labels):
                cluster_points = points[labels == cluster]
                sums[cluster] += np.array(
                    [*cluster_points.sum(axis=0).tolist(), len(cluster_points)], object
                )
        rows = [
            (*index, *digit)
            for index, total in np.ndenumerate(sums)
            for digit in _split_digits(total)
        ]
        yield pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(_DIGITS_SCHEMA)).T),
            _DIGITS_SCHEMA,
        )

    partial_sums = vectors.select("vector").mapInArrow(
        pickle_by_value(sum_partition), from_arrow_schema(_DIGITS_SCHEMA)
    )
    digits = partial_sums.groupBy("cluster", "dimension", "shift").agg(
        F.sum(col("digit").cast("decimal(28, 0)"))
    )
    totals = np.zeros(shape, object)
    for cluster, dimension, shift, digit in digits.collect():
        totals[cluster, dimension] += int(digit) << shift
    return [
        [total // count for total in sums] if count else centroid
        for centroid, (*sums, count) in zip(centroids, totals, strict=True)
    ]


def _split_digits(number: int) -> Iterator[tuple[int, int]]:
    for shift in range(0, number.bit_length(), _DIGIT_BITS):
        digit = abs(number) >> shift & (1 << _DIGIT_BITS) - 1
        yield shift, digit if number > 0 else -digit


def _filter_valid_vectors(
    vectors: DataFrame, options: ClusterOptions, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(id_col, vector_col).toDF("vec_id", "vector")
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double") * options.scale) < math.inf
    )
    return df.where((size("vector") == options.dimensions) & is_finite)


def _quantize(vectors: pa.Array, options: ClusterOptions) -> np.ndarray:
    """Scale and floor the vectors into an integer matrix with one row per vector."""
    floored = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * options.scale
    ).reshape(-1, options.dimensions)
    return (
        floored.astype(np.int64)
        if np.abs(floored).max(initial=0) < 2**62
        else np.frompyfunc(int, 1, 1)(floored)
    )
