"""Open-vocabulary tokenization for the language model: each word's token is the 64-bit hash of its text.

Words are split on ASCII whitespace, preserving case and punctuation. Each task computes word and
n-gram ids independently, so no global vocabulary is ever collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from vacancylake.llm.batches import flat_bytes
from vacancylake.llm.parcels import SHARD_BITS
from vacancylake.llm.span_hashes import xxh64

# The seed used by Spark's `xxhash64`.
_SEED = 42

# Odd multiplier for n-gram keys. Each token is multiplied by it once for every token that follows.
_HASH_MULTIPLIER = 0xC2B2AE3D27D4EB4D


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    `spellings` holds the distinct words. For each occurrence, `places` holds its index into `spellings`
    and `owners` holds the index of its source text.
    """

    spellings: pa.Array
    places: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` into words. A null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    is_word = pc.greater(pc.binary_length(words), 0)
    words = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        text_indices.filter(is_word).to_numpy(),
    )


def split_words_column(text: Column | str) -> Column:
    """Split a text column into an array of words, using the same rules as `split_words`."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word, matching the output of Spark's `xxhash64`."""
    content, offsets = flat_bytes(words)
    return xxh64(content, offsets[:-1], offsets[1:], _SEED).view(np.int64)


# Sentinel tokens, hashed from strings that can never be words.
START, END = hash_words(pa.array([" ", ""])).tolist()


def iter_suffix_keys(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash keys for the first row of `ngrams` (the row itself), then for the first two rows, and so on.

    From the second key onwards, the leading bits are the same, so those keys map to the same shard.
    """
    key = np.zeros(ngrams.shape[1], np.uint64)
    for lag, tokens in enumerate(ngrams.view(np.uint64)):
        weighted = tokens * np.uint64(pow(_HASH_MULTIPLIER, lag, 2**64))
        key = key + weighted if lag < 2 else key ^ weighted >> SHARD_BITS
        yield key.view(np.int64)


def recover_last_tokens(keys: np.ndarray, first_tokens: np.ndarray) -> np.ndarray:
    """Recover the last token of each bigram from its key and its first token."""
    return keys - (first_tokens.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)).view(
        np.int64
    )
