"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), estimated by joining n-gram counts.

Every word and n-gram in the training text is counted and identified by a 64-bit hash. The model stores
one *weight* per n-gram: the log ratio of its probability to its back-off probability, plus the log of its
own back-off factor as a context. Unigrams back off to a spelling model.
A text's log probability is then the spelling log probability of all its words, plus the weights of all its n-grams
of all lengths, where unseen n-grams have zero weight. `perplexity` computes this sum.

N-grams are sharded by their last two tokens, so each is co-located with the shorter ones it backs off to. Shards send
their partial sums for unigrams and contexts to the shards that own those keys, and receive the totals. Even the most
frequent word therefore produces only one entry per shard.

To limit disk usage, large shuffles run in *waves*, each covering a subset of the shards, and the counts are deleted
one partition at a time as their weights are written.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import bounded_slices, pickle_by_value
from vacancylake.llm.key_filter import ShardFilter
from vacancylake.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    SMALL_ARROW_BATCH_CONF,
    ShuffleBlock,
    to_arrow_table,
    map_blocks,
    map_shards,
    deal,
    opened,
    pack,
    blocks_from_rows,
    build_reply_blocks,
    shard_id_column,
    get_shard_ids,
)
from vacancylake.llm.sorted_hashes import distinct, sort_with_indices
from vacancylake.llm.spelling import SpellingModel
from vacancylake.llm.word_tokens import (
    END,
    START,
    TokenizedTexts,
    recover_last_tokens,
    split_words,
    iter_suffix_keys,
    hash_words,
)
from vacancylake.session import configured
from vacancylake.sources.scratch import (
    PartitionedScratchTable,
    ScratchSpace,
    eager_shuffle_cleanup,
    materialize_bucketed,
)

# Log values are quantized to multiples of this unit, so sums do not depend on the order of addition.
LOG_UNIT = 2.0**-20

_SLICE_BYTES = 2 << 20
_MIN_SHARDS = 4
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Estimation needs more memory than lookup, so each shard of the final model is trained as several smaller shards.
_TEXT_BYTES_PER_SHARD = 3 << 20
_PARTS_PER_SHARD = 2
_SHARDS_PER_BUCKET = 4

_TEXT_BYTES_PER_WAVE, _MOST_WAVES = 32 << 20, 3
_TEXT_BYTES_PER_PILE, _MOST_PILES = 16 << 20, 12

# Shuffle blocks are already compressed, and every scoring wave reads the model's blocks.
_UNCOMPRESSED_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}

# Per n-gram length: the `total` count, and the number of n-grams with a count of 1, 2, 3, 4 and more than 4.
_COUNT_STATS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "total", "one", "two", "three", "four", "more"), pa.int64()
    )
)


@dataclass(frozen=True)
class LanguageModel:
    """Weight blocks bucketed by `shard` and `lane` (always 0), a Bloom filter of their keys, and per-shard traffic.

    `traffic` is each shard's fraction of all keys, since a slice of texts looks up even the most frequent key only
    once. `escape` is the log probability that a word without context backs off to the spelling model.
    """

    order: int
    parcels: DataFrame
    seen: ShardFilter
    traffic: list[float]
    spelling: SpellingModel
    escape: float

    @property
    def weights(self) -> DataFrame:
        """Each `gram` with its `weight` and its context-free weight `alone`, which is 0 except for unigrams."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks_from_rows(batch):
                    yield pa.record_batch(
                        list(block.columns()), ["gram", "weight", "alone"]
                    )

        return self.parcels.mapInArrow(
            pickle_by_value(unpack), "gram bigint, weight bigint, alone bigint"
        )


def train(texts: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on every word in the `text` column, reading the input once.

    The three discounts for each n-gram length are estimated from its counts of counts, falling back to
    0.5, 1 and 1.5 if there is too little data. The discounted unigram mass is spread over all possible words,
    seen or not, by the spelling model. Without any training words, all bytes are equally likely.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    spark = texts.sparkSession
    model_shard = floor(col("shard") / _PARTS_PER_SHARD).cast("int")
    with eager_shuffle_cleanup(spark), configured(
        spark, SMALL_ARROW_BATCH_CONF
    ), ExitStack() as training_stack:
        with ScratchSpace(spark) as scratch, ExitStack() as counting_stack:
            texts = counting_stack.enter_context(ScratchSpace(spark)).keep(
                texts.select("text")
            )
            total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
            num_shards = max(
                _MIN_SHARDS, math.ceil(total_bytes / _TEXT_BYTES_PER_SHARD)
            )
            num_buckets = max(
                min(num_shards, spark.sparkContext.defaultParallelism),
                math.ceil(num_shards / _SHARDS_PER_BUCKET),
            )
            num_tasks = max(num_buckets, spark.sparkContext.defaultParallelism)
            counter = _NgramCounter(
                order,
                num_shards * _PARTS_PER_SHARD,
                min(_MOST_WAVES, total_bytes // _TEXT_BYTES_PER_WAVE + 1),
            )
            num_partitions = min(_MOST_PILES, total_bytes // _TEXT_BYTES_PER_PILE + 1)
            staging = training_stack.enter_context(
                PartitionedScratchTable(
                    spark,
                    from_arrow_schema(SHUFFLE_BLOCK_SCHEMA),
                    model_shard,
                    num_partitions,
                )
            )

            words = scratch.keep(
                texts.mapInArrow(pickle_by_value(_spellings), "word string").distinct()
            )
            spelling = SpellingModel(words, LOG_UNIT)
            for wave in range(counter.waves):
                partial_counts = texts.mapInArrow(
                    pickle_by_value(partial(counter.count_slices, wave)),
                    from_arrow_schema(SHUFFLE_BLOCK_SCHEMA),
                )
                staging.add(map_shards(counter.merge, partial_counts))
            counts = staging.whole().coalesce(num_tasks)
            counting_stack.close()

            vocabulary = map_blocks(counter.word_sums, counts).union(
                _score_spellings(words, spelling, counter.shards)
            )
            vocabulary = scratch.keep(vocabulary)
            estimator = _build_estimator(
                counter,
                scratch.keep(
                    map_shards(counter.tally, vocabulary, _COUNT_STATS_SCHEMA)
                ),
            )
            staging.add(map_shards(estimator.answer_words, vocabulary))

        for wave in range(counter.waves):
            staging.add(
                map_shards(
                    estimator.answer_contexts,
                    map_blocks(partial(counter.context_sums, wave), counts),
                )
            )
        bucket_cols = {"shard": model_shard, "lane": lit(0)}
        weight_partitions = (
            map_shards(estimator.weigh, partition).withColumns(bucket_cols)
            for partition in staging.use_up()
        )
        with configured(spark, _UNCOMPRESSED_CONF):
            weights = materialize_bucketed(
                spark, weight_partitions, "language-model", num_buckets, "shard", "lane"
            )
        key_filter = ShardFilter(weights.coalesce(num_tasks), counter.shards)
    shard_sizes = dict(weights.groupBy("shard").sum("size").collect())
    num_keys = sum(shard_sizes.values()) or 1
    traffic = [shard_sizes.get(shard, 0) / num_keys for shard in range(num_shards)]
    return LanguageModel(
        order, weights, key_filter, traffic, spelling, estimator.escape
    )


def discounts(counts_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Return the discounts D1, D2 and D3+, given the number of n-grams with each count from 1 to 4."""
    frequencies = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(frequencies[1:]):
        return _FALLBACK_DISCOUNTS
    scale = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    estimates = tuple(
        count - (count + 1) * scale * frequencies[count + 1] / frequencies[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def extract_ngrams(words: TokenizedTexts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts with words, one per column with the last token first, and each one's text index.

    Each text yields one n-gram of only start tokens, one ending in each word, and one ending in the end token.
    """
    lengths = np.bincount(words.owners, minlength=1)
    end_offsets = np.cumsum(lengths + order + 1)
    stream = np.full(end_offsets[-1], START, np.int64)
    tokens = hash_words(words.spellings).take(words.places)
    stream[np.arange(len(words.owners)) + words.owners * (order + 1) + order] = tokens
    stream[end_offsets - 1] = END

    is_ngram_end = stream != START
    is_ngram_end[end_offsets - lengths - 2] = True
    text_indices = np.repeat(np.arange(len(lengths)), lengths + order + 1)
    positions = np.flatnonzero(is_ngram_end & (lengths > 0)[text_indices])
    return (
        np.stack([stream[positions - lag] for lag in range(order)]),
        text_indices[positions],
    )


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one length, their counts, and the index of each one's suffix in the next lower level.

    Bigrams have no suffix indices, since unigrams are stored in other shards.
    """

    grams: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray | None


@dataclass(frozen=True)
class _NgramCounter:
    """The counting stages of training. Methods that take shuffle blocks expect all the blocks of one shard."""

    order: int
    shards: int
    waves: int

    def count_slices(
        self, wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the n-grams in each slice of texts, for the shards in one wave."""
        for words in _iter_word_batches(batches):
            grams, _ = extract_ngrams(words, self.order)
            grams = grams.compress(
                (grams[0] != START) & self._is_in(wave, _keys(grams[:2])), axis=1
            )
            yield from to_arrow_table(self.summed(grams)).to_batches()

    def summed(
        self, grams: np.ndarray, counts: np.ndarray | None = None
    ) -> Iterator[ShuffleBlock]:
        """Aggregate counts per distinct n-gram, replacing its last token with the key of its last two tokens.

        N-grams that share a suffix of two or more tokens are adjacent in the output.
        """
        grams, inverse = _deduplicate_ngrams(grams)
        counts, (_, bigram_keys, *longer_keys) = np.bincount(inverse, counts).astype(
            np.int64
        ), iter_suffix_keys(grams)
        suffix_order = (
            np.lexsort([*longer_keys[-2::-1], bigram_keys])
            if self.order > 3
            else sort_with_indices(bigram_keys)[1]
        )
        return deal(
            "grams",
            self.shards,
            0,
            *(column[suffix_order] for column in (bigram_keys, *grams[1:], counts)),
        )

    def merge(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Merge the partial counts from all slices into one block."""
        return self.summed(*self._longest(blocks))

    def word_sums(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Emit each word's continuation count in this shard. Count statistics for longer n-grams stay on this shard."""
        shard = blocks[0].shard
        levels = self.levels(blocks)
        yield from deal(
            "words",
            self.shards,
            shard,
            *np.unique(levels[0].grams[0], return_counts=True),
        )
        yield pack(
            "tally",
            shard,
            shard,
            *np.transpose(
                [
                    _compute_count_stats(len(grams), counts)
                    for grams, counts, _ in levels
                ]
            ),
        )

    def tally(self, blocks: list[ShuffleBlock]) -> Iterator[tuple]:
        """Yield a `_COUNT_STATS_SCHEMA` row for each n-gram length."""
        yield _compute_count_stats(1, _merge_word_counts(blocks)[1])
        yield from map(
            tuple, opened(blocks, "tally", len(_COUNT_STATS_SCHEMA)).T.tolist()
        )

    def context_sums(
        self, wave: int, blocks: list[ShuffleBlock]
    ) -> Iterator[ShuffleBlock]:
        """For each context in one wave, emit the length and count statistics of this shard's n-grams that extend it.

        The statistics are the number of n-grams with a count of 1, 2 and 3+, and the total excess of counts over 3.
        """
        selected = []
        for grams, counts, _ in self.levels(blocks):
            keys = _keys(grams[1:])
            indices = np.flatnonzero(self._is_in(wave, keys))
            selected.append(
                [keys[indices], counts[indices], np.full(len(indices), len(grams))]
            )
        keys, counts, lengths = map(np.concatenate, zip(*selected, strict=True))
        contexts, inverse = distinct(keys)
        length_by_context = np.empty_like(contexts)
        length_by_context[inverse] = lengths
        context_stats = _sum_by_index(
            inverse, counts == 1, counts == 2, counts > 2, np.maximum(counts - 3, 0)
        )
        return deal(
            "contexts",
            self.shards,
            blocks[0].shard,
            contexts,
            length_by_context,
            *context_stats,
        )

    def levels(self, blocks: list[ShuffleBlock]) -> list[_NgramLevel]:
        """Build the levels from bigrams up. Lower orders use continuation counts (distinct preceding tokens)."""
        (grams, counts), levels = self._longest(blocks), []
        while len(grams) > 2:
            lower_grams, suffix_indices = _deduplicate_adjacent(grams[:-1])
            levels.append(_NgramLevel(grams, counts, suffix_indices))
            grams = lower_grams
            counts = np.bincount(suffix_indices)
        return [_NgramLevel(grams, counts, None), *reversed(levels)]

    def _is_in(self, wave: int, keys: np.ndarray) -> np.ndarray:
        return (np.arange(self.shards) % self.waves == wave)[
            get_shard_ids(keys, self.shards)
        ]

    def _longest(self, blocks: list[ShuffleBlock]) -> tuple[np.ndarray, np.ndarray]:
        rows = opened(blocks, "grams", self.order + 1)
        rows[0] = recover_last_tokens(rows[0], rows[1])
        return rows[:-1], rows[-1]


@dataclass(frozen=True)
class _Estimator:
    """The training stages that need the discounts for each n-gram length and the `total` unigram count.

    All probabilities are in log space, since the probability of a long spelling would underflow a double.
    """

    counter: _NgramCounter
    discounts: dict[int, tuple[float, ...]]
    total: int
    escape: float

    def answer_words(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Send unigram log probabilities back to the requesting shards. Their weight terms stay on this shard."""
        (words, counts, inverse), (vocabulary, spelling_log_probs) = _merge_word_counts(
            blocks
        ), opened(blocks, "spelt", 2)
        backoff_log_probs = (
            spelling_log_probs[np.searchsorted(vocabulary, words)] * LOG_UNIT
            + self.escape
        )
        terms = self._terms(1, counts, self.total, backoff_log_probs)
        yield from build_reply_blocks(
            blocks, "words", (backoff_log_probs + terms)[inverse]
        )
        yield from deal("terms", self.counter.shards, 0, words, terms)

    def answer_contexts(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Send global context statistics back to the requesting shards. The back-off factors stay on this shard."""
        keys, lengths, *partial_stats = opened(blocks, "contexts", 6)
        contexts, inverse = distinct(keys)
        context_stats = _sum_by_index(inverse, *partial_stats)
        length_by_context = np.empty_like(contexts)
        backoffs = np.empty(len(contexts))
        length_by_context[inverse] = lengths
        for length in range(2, self.counter.order + 1):
            indices = np.flatnonzero(length_by_context == length)
            _, backoffs[indices] = self._totals_and_backoffs(
                length, context_stats.take(indices, axis=1)
            )
        yield from build_reply_blocks(
            blocks, "contexts", *context_stats.take(inverse, axis=1)
        )
        yield from deal("backoffs", self.counter.shards, 0, contexts, backoffs)

    def weigh(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Emit the shard's sorted n-gram keys with their in-context and context-free weights."""
        (words, unigram_terms), (contexts, backoffs) = opened(
            blocks, "terms", 2
        ), opened(blocks, "backoffs", 2)
        unigram_terms, backoffs = unigram_terms.view(np.float64), backoffs.view(
            np.float64
        )
        keys, terms = zip(
            (words, unigram_terms),
            (contexts, backoffs),
            *self._longer_terms(blocks),
            strict=True,
        )
        keys, inverse = distinct(np.concatenate(keys))
        sums = (
            np.bincount(inverse[: len(log_values)], log_values, len(keys))
            for log_values in (np.concatenate(terms), unigram_terms)
        )
        if len(keys):
            shard = blocks[0].shard
            yield pack(
                "weights",
                shard,
                shard,
                keys,
                *(
                    np.rint(log_values / LOG_UNIT).astype(np.int64)
                    for log_values in sums
                ),
            )

    def _longer_terms(
        self, blocks: list[ShuffleBlock]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and weight terms for each n-gram length from 2 up."""
        levels = self.counter.levels(blocks)
        context_stats = opened(blocks, "contexts", 4)
        (lower_log_probs,) = opened(blocks, "words", 1).view(np.float64)
        levels[0] = levels[0]._replace(suffixes=distinct(levels[0].grams[0])[1])
        for (grams, counts, suffix_indices), context_indices in zip(
            levels, _context_indices(levels), strict=True
        ):
            totals, backoffs = self._totals_and_backoffs(
                len(grams), context_stats.take(context_indices, axis=1)
            )
            backoff_log_probs = backoffs + lower_log_probs[suffix_indices]
            terms = self._terms(len(grams), counts, totals, backoff_log_probs)
            yield _keys(grams), terms
            lower_log_probs = backoff_log_probs + terms

    def _totals_and_backoffs(
        self, length: int, context_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (n1, n2, n3_plus, excess), level_discounts = (
            context_stats,
            self.discounts[length],
        )
        totals = n1 + 2 * n2 + 3 * n3_plus + excess
        return totals, np.log(
            (
                level_discounts[0] * n1
                + level_discounts[1] * n2
                + level_discounts[2] * n3_plus
            )
            / totals
        )

    def _terms(
        self,
        length: int,
        counts: np.ndarray,
        totals: np.ndarray | int,
        backoff_log_probs: np.ndarray,
    ) -> np.ndarray:
        gram_discounts = np.array([0.0, *self.discounts[length]])[np.minimum(counts, 3)]
        return np.logaddexp(
            0, np.log((counts - gram_discounts) / totals) - backoff_log_probs
        )


def _build_estimator(counter: _NgramCounter, count_stats: DataFrame) -> _Estimator:
    discounts_by_length, total, escape = {}, 0, 0.0
    for length, level_total, *frequencies in (
        count_stats.groupBy("length").sum(*_COUNT_STATS_SCHEMA.names[1:]).collect()
    ):
        d1, d2, d3_plus = discounts_by_length[length] = discounts(
            dict(enumerate(frequencies, 1))
        )
        if length == 1 and level_total:
            total = level_total
            escape = math.log(
                (
                    d1 * frequencies[0]
                    + d2 * frequencies[1]
                    + d3_plus * sum(frequencies[2:])
                )
                / level_total
            )
    return _Estimator(counter, discounts_by_length, total, escape)


def _compute_count_stats(length: int, counts: np.ndarray) -> tuple[int, ...]:
    return (
        length,
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist(),
    )


def _merge_word_counts(
    blocks: list[ShuffleBlock],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct words, their counts summed over all senders, and the inverse indices."""
    tokens, continuation_counts = opened(blocks, "words", 2)
    words, inverse = distinct(tokens)
    return words, *_sum_by_index(inverse, continuation_counts), inverse


def _sum_by_index(indices: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(indices, column) for column in columns], np.int64)


def _iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        texts = batch["text"].drop_null()
        for row_slice in bounded_slices(pc.binary_length(texts), _SLICE_BYTES):
            yield split_words(texts[row_slice])


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words of each batch, plus the empty string that marks the end of a text."""
    for batch in batches:
        if chunks := [
            words.spellings.cast(pa.string()) for words in _iter_word_batches([batch])
        ]:
            yield pa.record_batch(
                {"word": pc.unique(pa.chunked_array([*chunks, pa.array([""])]))}
            )


def _score_spellings(
    words: DataFrame, spelling: SpellingModel, num_shards: int
) -> DataFrame:
    """Return one block per shard, with its sorted words and their spelling log probabilities."""

    def score_shard(group: pa.Table) -> pa.Table:
        spellings = group["word"].combine_chunks()
        return to_arrow_table(
            deal(
                "spelt",
                num_shards,
                0,
                hash_words(spellings),
                spelling.log_probabilities(spellings),
            )
        )

    groups = words.withColumn(
        "shard", shard_id_column(xxhash64("word"), num_shards)
    ).groupBy("shard")
    return groups.applyInArrow(
        pickle_by_value(score_shard), from_arrow_schema(SHUFFLE_BLOCK_SCHEMA)
    )


def _keys(grams: np.ndarray) -> np.ndarray:
    *_, keys = iter_suffix_keys(grams)
    return keys


def _deduplicate_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by key, and the inverse indices that map each input n-gram to them."""
    keys, inverse = distinct(_keys(grams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return grams.take(unique_indices, axis=1), inverse


def _deduplicate_adjacent(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_deduplicate_ngrams`, but preserve the input order. Duplicate n-grams must be adjacent."""
    is_new = np.ones(grams.shape[1], bool)
    is_new[1:] = (grams[:, 1:] != grams[:, :-1]).any(axis=0)
    return grams.compress(is_new, axis=1), np.cumsum(is_new) - 1


def _context_indices(levels: list[_NgramLevel]) -> list[np.ndarray]:
    """For each level, return the index of each n-gram's context in the sorted keys of all contexts."""
    _, inverse = distinct(np.concatenate([_keys(level.grams[1:]) for level in levels]))
    return np.split(inverse, np.cumsum([len(level.counts) for level in levels])[:-1])
