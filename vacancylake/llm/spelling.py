"""How likely a word is by its spelling alone, so that an unknown word costs what its bytes do."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from vacancylake.llm.batches import flat_bytes, pickle_by_value

_NUM_BYTE_VALUES = 256


class SpellingModel:
    """The probability of each byte after each other in the column `word`, smoothed towards the bytes' own shares.

    A space stands before and after each word, so the probabilities of all spellings add up to 1. Every digit is
    spelt as 0, as in CCNet (Wenzek et al., 2020): which number a text names says nothing of its fluency.
    """

    def __init__(self, words: DataFrame, unit: float):
        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_BYTE_VALUES**2, np.int64)
            for batch in batches:
                counts += np.bincount(
                    _extract_byte_bigrams(batch["word"])[0], minlength=len(counts)
                )
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"pair": seen, "count": counts[seen]})

        partial = words.select("word").mapInArrow(
            pickle_by_value(count_pairs), "pair bigint, count bigint"
        )
        table = np.zeros((_NUM_BYTE_VALUES, _NUM_BYTE_VALUES))
        for pair, count in partial.groupBy("pair").sum("count").collect():
            table.flat[pair] = count
        table += (
            _NUM_BYTE_VALUES
            * (table.sum(axis=0) + 1)
            / (table.sum() + _NUM_BYTE_VALUES)
        )
        self._logs = (
            np.rint(np.log(table / table.sum(axis=1, keepdims=True)) / unit)
            .astype(np.int32)
            .ravel()
        )

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """The log probability of each word, in whole multiples of the model's unit."""
        pairs, offsets = _extract_byte_bigrams(words)
        return np.diff(
            np.cumulative_sum(self._logs[pairs], dtype=np.int64, include_initial=True)[
                offsets
            ]
        )

    def column(self, word: Column | str) -> Column:
        """`log_probabilities` of a column."""

        def spell(words: pa.Array) -> pa.Array:
            return pa.array(self.log_probabilities(words))

        return arrow_udf(pickle_by_value(spell), "bigint")(word)


def _extract_byte_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the byte pairs of all words end to end, and the offsets that delimit each word's."""
    content, offsets = flat_bytes(words)
    spaced = np.insert(content, offsets, ord(" ")).astype(np.int32)
    spaced[(spaced > ord("0")) & (spaced <= ord("9"))] = ord("0")
    return spaced[:-1] * _NUM_BYTE_VALUES + spaced[1:], offsets + np.arange(
        len(offsets)
    )
