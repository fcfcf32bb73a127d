"""Partition a vector space into inverted lists (IVF) so a search can skip lists that are far from the query."""

from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from vacancylake.llm.batches import pickle_by_value

# Training sample size: vectors per list, and the maximum total number of components.
_SAMPLE_PER_LIST = 32
_MOST_SAMPLE_VALUES = 1 << 23
_MAX_LISTS = 4096

_FITTING_ROUNDS = 8
_VECTOR_BATCH_SIZE = 1024


class CoarseQuantizer:
    """Assigns each vector to the inverted list of its nearest centroid."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids

    @classmethod
    def fitted(
        cls, vectors: DataFrame, num_rows: int, dim: int, rows_per_list: int
    ) -> Self:
        """Fit lists of about `rows_per_list` vectors with k-means on at most 64 MiB, sampled by hashing `id`."""
        num_lists = min(
            num_rows // rows_per_list,
            _MAX_LISTS,
            _MOST_SAMPLE_VALUES // (_SAMPLE_PER_LIST * max(dim, 1)),
        )
        if num_lists < 2:
            return cls(np.zeros((1, dim)))
        sample_size = num_lists * _SAMPLE_PER_LIST
        sample_key = xxhash64("id") / 2.0**64 + 0.5
        sample_df = (
            vectors.filter(sample_key < 2 * sample_size / num_rows)
            .orderBy(sample_key)
            .limit(sample_size)
        )
        sample = as_matrix(sample_df.toArrow()["vector"].combine_chunks())
        quantizer = cls(sample[:num_lists].copy())
        for _ in range(_FITTING_ROUNDS):
            list_ids = quantizer.nearest(sample, 1)[:, 0]
            for list_id in np.unique(list_ids):
                quantizer.centroids[list_id] = sample[list_ids == list_id].mean(axis=0)
        return quantizer

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of the `k` nearest lists for each vector, nearest first."""
        sq_norms = np.square(self.centroids).sum(axis=1)
        results = []
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            distances = (
                sq_norms
                - 2 * vectors[start : start + _VECTOR_BATCH_SIZE] @ self.centroids.T
            )
            results.append(
                distances.argmin(axis=1)[:, None]
                if k == 1
                else distances.argsort(stable=True)[:, :k]
            )
        return np.concatenate(results).astype(np.int32)

    def probed_by(self, vector: Column | str, k: int) -> Column:
        """Apply `nearest` to a vector column, returning an array of the `k` list ids to probe."""

        def find_nearest_lists(vectors: pa.Array) -> pa.Array:
            list_ids = self.nearest(as_matrix(vectors), k).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(list_ids) + 1, k), list_ids
            )

        return arrow_udf(pickle_by_value(find_nearest_lists), "array<int>")(vector)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
