"""Scores texts under a Kneser-Ney model using a sharded join, so that no task holds the whole model.

The model, including its unigrams, is sharded by hash range. Each *slice* of texts looks up its distinct n-grams once,
receives their weights and sums them per text in a single task. Shuffle volume therefore scales with the number of
n-grams, and a text produces one row regardless of the shard count. N-grams rejected by the model's membership filter
have zero weight and are not shuffled. To handle skew, each shard is salted into *lanes* in proportion to its share of
the lookups. A large corpus is scored in sequential *waves*, each of which frees its shuffle data before the next starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, get, lit, octet_length, pmod, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import bounded_slices, pickle_by_value
from vacancylake.llm.key_filter import ShardFilter
from vacancylake.llm.kneser_ney import LOG_UNIT, LanguageModel, extract_ngrams
from vacancylake.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    SMALL_ARROW_BATCH_CONF,
    ShuffleBlock,
    to_arrow_table,
    iter_block_batches,
    deal,
    opened,
    pack,
    pack_blocks,
    blocks_from_rows,
)
from vacancylake.llm.sorted_hashes import SortedHashIndex, sort_with_indices, runs
from vacancylake.llm.spelling import SpellingModel
from vacancylake.llm.word_tokens import (
    START,
    TokenizedTexts,
    split_words,
    iter_suffix_keys,
)
from vacancylake.operators.counts import union_all
from vacancylake.session import configured
from vacancylake.sources.scratch import eager_shuffle_cleanup, materialize

# A *use* encodes one n-gram occurrence: the high bits index the slice's lookup keys, the low bits its texts (owners).
_SLICE_BYTES, _OWNER_BITS = 4 << 20, 13
_OWNER_MASK = (1 << _OWNER_BITS) - 1

_TEXT_BYTES_PER_TASK = 16 << 20
_TEXT_BYTES_PER_LANE = 40 << 20
_TEXT_BYTES_PER_WAVE, _MOST_WAVES = 48 << 20, 16

# Every wave scans the whole model, so above this shard count waves scale with it, to a third of its training text size.
_SHARDS_PER_WAVE = 48

_PARTIAL_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("key", "weight", "alone", "spelt", "tokens", "repeats"), pa.int64())
)


def perplexities(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """Return a materialized table of `entropy` and `n_tokens` for each 64-bit `key` whose `text` contains words.

    Entropy is the log of the perplexity. The end of a text counts as a token. `context_gain` is the mean log ratio of
    each token's probability in context to its unigram probability, which is about 0 for randomly ordered words.
    `repeat_share` is the fraction of tokens that equal the previous word or end an n-gram of the model's order that
    occurred earlier in the text. Rows may share a key only if their text is identical.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bytes_per_wave = (
        _TEXT_BYTES_PER_WAVE
        * max(len(model.traffic), _SHARDS_PER_WAVE)
        // _SHARDS_PER_WAVE
    )
    num_waves = min(_MOST_WAVES, total_bytes // bytes_per_wave + 1)
    with eager_shuffle_cleanup(texts.sparkSession), configured(
        texts.sparkSession, SMALL_ARROW_BATCH_CONF
    ):
        wave_dfs = (
            texts.where(pmod(F.hash("key"), lit(num_waves)) == wave)
            for wave in range(num_waves)
        )
        return union_all(
            [
                materialize(
                    _compute_entropy_scores(model, df, total_bytes // num_waves),
                    "perplexities",
                )
                for df in wave_dfs
            ]
        )


def _compute_entropy_scores(
    model: LanguageModel, texts: DataFrame, text_bytes: int
) -> DataFrame:
    request_builder = _LookupRequestBuilder(
        model.order, len(model.traffic), model.seen, model.spelling
    )
    lane_counts = [
        int(text_bytes * share) // _TEXT_BYTES_PER_LANE + 1 for share in model.traffic
    ]
    num_lanes = get(lit(np.array(lane_counts, np.int32)), "shard")
    # A wave keeps only a fraction of each input split, and starting a Python task costs as much as scoring a small one.
    num_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        text_bytes // _TEXT_BYTES_PER_TASK + 1,
    )

    # Sort the texts so that a retried task produces identical slices, which the lookup responses still match.
    requests = (
        texts.select("key", "text")
        .coalesce(num_tasks)
        .sortWithinPartitions("key")
        .mapInArrow(
            pickle_by_value(request_builder.post),
            from_arrow_schema(SHUFFLE_BLOCK_SCHEMA),
        )
        .withColumn("lane", pmod(F.hash("sender"), num_lanes))
    )
    # With one lane per shard, the bucketed model needs no shuffle and only the request blocks are shuffled.
    weights = model.parcels
    if max(lane_counts) > 1:
        weights = weights.withColumn("lane", explode(sequence(lit(0), num_lanes - 1)))
    partial_sums = (
        weights.groupBy("shard", "lane")
        .cogroup(requests.groupBy("shard", "lane"))
        .applyInArrow(
            pickle_by_value(_lookup_weights), from_arrow_schema(SHUFFLE_BLOCK_SCHEMA)
        )
        .groupBy("sender")
        .applyInArrow(
            pickle_by_value(_sum_weights_by_text),
            from_arrow_schema(_PARTIAL_SUMS_SCHEMA),
        )
    )
    total_tokens = F.sum("tokens")
    return partial_sums.groupBy("key").agg(
        (
            -(F.sum("weight") + F.sum("spelt")) / total_tokens * LOG_UNIT - model.escape
        ).alias("entropy"),
        (total_tokens / count("*")).cast("bigint").alias("n_tokens"),
        (F.sum("repeats") / total_tokens).alias("repeat_share"),
        ((F.sum("weight") - F.sum("alone")) / total_tokens * LOG_UNIT).alias(
            "context_gain"
        ),
    )


@dataclass(frozen=True)
class _LookupRequestBuilder:
    """Builds the n-gram lookup requests for the document side of the join."""

    order: int
    shards: int
    seen: ShardFilter
    spelling: SpellingModel

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the request blocks for each slice of a partition, giving every slice a unique sender id."""
        sender_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            # Give short texts a minimum size, so that the text indices of a slice fit in `_OWNER_BITS` bits.
            sizes = pc.max_element_wise(
                pc.binary_length(batch["text"]), _SLICE_BYTES >> _OWNER_BITS
            )
            for row_slice in bounded_slices(sizes, _SLICE_BYTES):
                yield from to_arrow_table(
                    self._parcels(batch[row_slice], sender_id)
                ).to_batches()
                sender_id += 1

    def _parcels(self, batch: pa.RecordBatch, sender_id: int) -> Iterator[ShuffleBlock]:
        """Yield each shard's lookup keys. The metadata for summing the responses passes through one arbitrary shard."""
        words = split_words(batch["text"])
        text_keys = batch["key"].to_numpy()
        ngram_keys, text_indices, repeat_text_indices = self._entries(words)
        metadata_shard = int(text_keys[0]) % self.shards
        yield pack(
            "texts",
            metadata_shard,
            sender_id,
            text_keys,
            *self._own_sums(len(text_keys), words, repeat_text_indices)
        )
        if len(ngram_keys):
            # The sort preserves text order within each key, so the occurrences are sorted, which compresses best.
            ngram_keys, sort_indices = sort_with_indices(ngram_keys)
            ngram_keys, occurrences = runs(ngram_keys)
            occurrences <<= _OWNER_BITS
            occurrences |= text_indices.take(sort_indices)
            yield pack("uses", metadata_shard, sender_id, occurrences)
            yield from deal("keys", self.shards, sender_id, ngram_keys)

    def _entries(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram keys that pass the model's filter, their text indices, and the text index of each repeat."""
        ngrams, text_indices = extract_ngrams(words, self.order)
        key_chunks = []
        text_index_chunks = []
        text_indices = text_indices.astype(np.uint16)
        candidates = np.arange(len(text_indices))
        is_start = ngrams[0] == START
        for keys in iter_suffix_keys(ngrams):
            candidates = candidates.compress(self.seen.admits(keys.take(candidates)))
            key_chunks.append(keys.take(candidates))
            text_index_chunks.append(text_indices.take(candidates))
            # A longer n-gram is in the model only if both this one and the previous one are. Only START precedes START.
            candidates = candidates.compress(
                (np.diff(candidates, prepend=-1) == 1) | is_start.take(candidates)
            )
        return (
            np.concatenate(key_chunks),
            np.concatenate(text_index_chunks),
            _find_repeated_token_owners(ngrams, keys, text_indices),
        )

    def _own_sums(
        self, num_texts: int, words: TokenizedTexts, repeat_text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log probability under the spelling model, its token count and its repeat count."""
        log_probs = np.repeat(
            self.spelling.log_probabilities(pa.array([""])), num_texts
        )
        np.add.at(
            log_probs,
            words.owners,
            self.spelling.log_probabilities(words.spellings)[words.places],
        )
        return (
            log_probs,
            np.bincount(words.owners, minlength=num_texts) + 1,
            np.bincount(repeat_text_indices, minlength=num_texts),
        )


def _lookup_weights(weights: pa.Table, requests: pa.Table) -> pa.Table:
    """Replace key blocks with weight blocks and pass the other blocks through. Unknown keys get zero weight."""
    model_keys, *weight_columns = (
        opened(blocks_from_rows(weights), "weights", 3)
        if len(weights)
        else np.zeros((3, 1), np.int64)
    )
    key_index = SortedHashIndex(model_keys)
    blocks = blocks_from_rows(requests)
    responses = [block for block in blocks if block.kind != "keys"]
    for batch in iter_block_batches(blocks, "keys"):
        (lookup_keys,) = opened(batch, "keys", 1)
        positions = key_index.places(lookup_keys)
        is_known = model_keys.take(positions) == lookup_keys
        headers = [(block.shard, block.sender, block.size) for block in batch]
        responses += pack_blocks(
            "weights",
            headers,
            *(column.take(positions) * is_known for column in weight_columns)
        )
    return to_arrow_table(responses)


def _sum_weights_by_text(responses: pa.Table) -> pa.Table:
    """Sum one slice's weights per text, dropping texts with no words. In shard order, weights match the sorted keys."""
    blocks = sorted(blocks_from_rows(responses), key=lambda block: block.shard)
    (keys, spelling_log_probs, token_counts, repeat_counts), (occurrences,) = opened(
        blocks, "texts", 4
    ), opened(blocks, "uses", 1)
    ngram_indices = occurrences >> _OWNER_BITS
    text_indices = occurrences & _OWNER_MASK
    sums = [
        np.bincount(text_indices, column[ngram_indices], len(keys)).astype(np.int64)
        for column in opened(blocks, "weights", 2)
    ]
    return pa.table(
        [keys, *sums, spelling_log_probs, token_counts, repeat_counts],
        schema=_PARTIAL_SUMS_SCHEMA,
    ).filter(token_counts > 1)


def _find_repeated_token_owners(
    ngrams: np.ndarray, keys: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of each token that equals the previous word or ends an n-gram seen earlier in its text."""
    repeats_previous = (ngrams[0] == ngrams[1]) & (ngrams[0] != START)
    packed = np.sort(
        keys[~repeats_previous] << _OWNER_BITS | text_indices[~repeats_previous]
    )
    return np.append(
        text_indices[repeats_previous],
        packed[1:][packed[1:] == packed[:-1]] & _OWNER_MASK,
    )
