"""Encode each text as a set of shingles, sorted in a global order that puts frequent shingles last.

Shingle frequencies are counted over the whole corpus in a fixed number of bins, indexed by the top bits of each hash.
Those bits are then replaced by the bin's frequency rank. This introduces no hash collisions, and sorting the
resulting values numerically gives the global order.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import pickle_by_value
from vacancylake.llm.shingles import hash_shingles

_BINS, _LOW_BITS = 1 << 18, 46

_SHINGLE_SET_SCHEMA = pa.schema(
    {"digest": pa.binary(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
)


class ShingleSetEncoder:
    """Encodes texts as sorted arrays of 64-bit shingle hashes, ordered by frequency in `corpus`'s `text` column."""

    def __init__(self, corpus: DataFrame, shingle_words: int):
        def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bin_counts = np.zeros(_BINS, np.int64)
            for batch in batches:
                for hashes in hash_shingles(batch["text"], shingle_words):
                    np.add.at(bin_counts, _get_bin_indices(hashes), 1)
            nonempty_bins = np.flatnonzero(bin_counts)
            yield pa.record_batch(
                {"bin": nonempty_bins, "count": bin_counts[nonempty_bins]}
            )

        partial_counts = corpus.select("text").mapInArrow(
            pickle_by_value(count_bins), "bin bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("bin").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_BINS, np.int64)
        counts[totals["bin"].to_numpy()] = totals["count"].to_numpy()
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        self._top_bits = corpus.sparkSession.sparkContext.broadcast(
            ranks - _BINS // 2 << _LOW_BITS
        )
        self._shingle_words = shingle_words

    def of(
        self, text: Column | str, prefix_length: Callable[[int], int] | None = None
    ) -> Column:
        """Return a struct of the shingle set's 128-bit `digest`, its `size` and its `shingles`.

        If `prefix_length` is given, only the first `prefix_length(size)` shingles are included.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            digests, sizes, shingles = [], [], []
            for hashes in hash_shingles(texts, self._shingle_words):
                shingle_set = self._ordered(hashes)
                digests.append(hashlib.sha256(shingle_set).digest()[:16])
                sizes.append(len(shingle_set))
                shingles.append(
                    shingle_set[: prefix_length(len(shingle_set))].copy()
                    if prefix_length
                    else shingle_set
                )
            return pa.record_batch(
                [digests, sizes, shingles], _SHINGLE_SET_SCHEMA
            ).to_struct_array()

        return arrow_udf(
            pickle_by_value(encode_batch), from_arrow_schema(_SHINGLE_SET_SCHEMA)
        )(text)

    def _ordered(self, hashes: np.ndarray) -> np.ndarray:
        values = np.sort(
            self._top_bits.value[_get_bin_indices(hashes)]
            | hashes.view(np.int64) & (1 << _LOW_BITS) - 1
        )
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _get_bin_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _LOW_BITS).view(np.int64)
