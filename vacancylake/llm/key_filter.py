"""A Bloom filter of hashed keys, used to drop rows that cannot match before a shuffle.

Its size is capped regardless of the number of keys. Beyond the cap the false positive rate rises, but the downstream
join drops those rows, so the filter never changes a result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftright

from vacancylake.llm.batches import pickle_by_value
from vacancylake.llm.parcels import SHARD_BITS, blocks_from_rows, get_shard_ids

_KEYS_PER_WORD = 8
_MOST_WORDS = 1 << 22

# Keys are tested in chunks of this size to keep intermediate arrays small.
_KEYS_PER_TEST = 1 << 15

# A key sets three bits of one 64-bit word. The bit positions and the word index are read from the key at these offsets.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


class KeyFilter:
    """A broadcast Bloom filter of at most 32 MiB. `keys` must be a materialized table with one column of hashes."""

    def __init__(self, keys: DataFrame):
        size = min(_MOST_WORDS, 1 << (keys.count() // _KEYS_PER_WORD).bit_length())
        word_index = shiftright("key", _WORD_SHIFT).bitwiseAND(size - 1).alias("word")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        nonzero_words = (
            keys.toDF("key")
            .groupBy(word_index)
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Test `keys` for membership, with no false negatives and about 1 in 30 false positives. For use in tasks."""
        words = self._words.value
        word = words[keys >> _WORD_SHIFT & len(words) - 1]
        matches = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            matches &= word >> (keys >> shift & 63)
        return matches.astype(bool)

    def condition(self, key: Column | str) -> Column:
        """Return a predicate that applies `admits` to a column, which must not contain nulls."""

        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.admits(keys.to_numpy()))

        return arrow_udf(pickle_by_value(might_contain), "boolean")(key)


class ShardFilter:
    """A Bloom filter on the first column of materialized `blocks`, at most one from each of `num_shards` senders.

    Each shard has its own segment of the bit array, so the filter is built without shuffling the keys.
    """

    def __init__(self, blocks: DataFrame, num_shards: int):
        num_keys = blocks.agg(F.sum("size")).first()[0] or 0
        size = max(1, min(_MOST_WORDS, num_keys // _KEYS_PER_WORD) // num_shards)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks_from_rows(batch):
                    keys = block.columns()[0]
                    segment = np.zeros(size, np.int64)
                    np.bitwise_or.at(segment, _word_index(keys, size), _bit_mask(keys))
                    yield pa.record_batch(
                        {"shard": [block.sender], "stretch": [segment.tobytes()]}
                    )

        words = np.zeros((num_shards, size), np.int64)
        for shard, segment in blocks.mapInArrow(
            pickle_by_value(build_segments), "shard bigint, stretch binary"
        ).collect():
            words[shard] = np.frombuffer(segment, np.int64)
        self._words = blocks.sparkSession.sparkContext.broadcast(words)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Test `keys` for membership, with no false negatives and a few false positives. For use in tasks."""
        words, matches = self._words.value, []
        num_shards, size = words.shape
        for chunk in np.array_split(keys, len(keys) // _KEYS_PER_TEST + 1):
            mask = _bit_mask(chunk)
            matches.append(
                words.take(
                    get_shard_ids(chunk, num_shards) * size + _word_index(chunk, size)
                )
                & mask
                == mask
            )
        return np.concatenate(matches)


def _word_index(keys: np.ndarray, size: int) -> np.ndarray:
    width = 64 - SHARD_BITS - _WORD_SHIFT
    return (keys >> _WORD_SHIFT & 2**width - 1) * size >> width


def _bit_mask(keys: np.ndarray) -> np.ndarray:
    first, second, third = (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
    return first | second | third
