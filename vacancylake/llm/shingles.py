"""Hash the word shingles of texts.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A shingle is a sequence of consecutive
words joined by spaces. A text shorter than the shingle size yields one shingle, and a null or blank text yields none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacancylake.llm.batches import bounded_slices, flat_bytes
from vacancylake.llm.span_hashes import xxh64

_HASH_SEED = 42
_SLICE_BYTES = 1 << 18


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 hashes of each text's shingles, in order and including duplicates."""
    for row_slice in bounded_slices(pc.binary_length(texts), _SLICE_BYTES):
        yield from _hash_shingle_batch(texts[row_slice], shingle_words)


def _hash_shingle_batch(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Normalise whitespace to one space after each word, then hash each shingle as a contiguous byte span."""
    content, offsets = flat_bytes(pc.ascii_lower(texts))
    content = np.insert(content, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_space = (content == ord(" ")) | (content >= ord("\t")) & (content <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    word_counts = np.diff(np.searchsorted(boundaries[::2], offsets))
    word_starts = np.cumulative_sum(
        boundaries[1::2] - boundaries[::2] + 1, include_initial=True
    )
    content[is_space] = ord(" ")
    normalised = content[1:][~(is_space[1:] & is_space[:-1])]

    text_ends = np.repeat(np.cumsum(word_counts), word_counts)
    shingle_ends = np.arange(len(text_ends)) + np.repeat(
        np.minimum(word_counts, shingle_words), word_counts
    )
    in_bounds = shingle_ends <= text_ends
    hashes = xxh64(
        normalised,
        word_starts[:-1][in_bounds],
        word_starts[shingle_ends[in_bounds]] - 1,
        _HASH_SEED,
    )
    return np.split(
        hashes,
        np.cumsum(np.maximum(word_counts - shingle_words + 1, word_counts > 0))[:-1],
    )
