"""Document fingerprints using content-defined chunking, based on FastCDC (Xia et al., USENIX ATC 2016).

A rolling gear hash is computed over the UTF-8 bytes of a text, and a chunk ends where its leading bits are zero.
Chunking is *normalised*: the threshold is strict until a chunk reaches its target size and loose afterwards,
which narrows the size distribution. Boundaries depend on the preceding bytes rather than on their offset, so
an insertion only affects nearby chunks.

The public functions are column expressions: they need no shuffle, and each fingerprint covers a whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
)

from vacancylake.llm.batches import bounded_slices, flat_bytes, pickle_by_value

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_HASH_BITS = 32
_SLICE_BYTES = 1 << 17

# Each fingerprint entry is a chunk digest with the chunk length packed into these low bits.
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum (`least`), target (`normal`) and maximum (`most`) chunk sizes in bytes.

    `normal` must be a power of two. The strict and loose thresholds differ from it by `normalisation` bits.
    """

    least: int = 16
    normal: int = 64
    most: int = 256
    normalisation: int = 1

    def __post_init__(self):
        is_ordered = 0 < self.least <= self.normal <= self.most <= _LENGTH_MASK
        if (
            not is_ordered
            or self.normal.bit_count() != 1
            or not 1 <= 2**self.normalisation < self.normal
        ):
            raise ValueError(f"unusable sizes: {self}")


def chunk_boundaries(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return the byte offsets of a text's chunk boundaries, from 0 to its length. Null is treated as empty."""

    def compute_boundaries(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(offsets, np.int32) for _, offsets in _chunk_texts(texts, sizes)],
            pa.list_(pa.int32()),
        )

    return arrow_udf(pickle_by_value(compute_boundaries), "array<int>")(text)


def fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return a sorted array with the packed digest and length of each distinct chunk. Null is treated as empty.

    The result depends only on the text, so duplicate rows get equal fingerprints and an empty table stays empty.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_entries(*chunked) for chunked in _chunk_texts(texts, sizes)],
            pa.list_(pa.int64()),
        )

    return arrow_udf(pickle_by_value(compute_fingerprints), "array<bigint>")(text)


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of chunk bytes in the `query` fingerprint whose chunks also appear in `reference`.

    An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    overlap_ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(overlap_ratio, (query == reference).cast("double"))


def as_hex(entries: Column) -> Column:
    """Format a fingerprint as hex, with twelve digest digits and four length digits per chunk."""
    return lower(
        array_join(transform(entries, lambda entry: lpad(F.hex(entry), 16, "0")), "")
    )


def _total_chunk_bytes(entries: Column) -> Column:
    return aggregate(
        entries,
        lit(0).cast("bigint"),
        lambda acc, entry: acc + entry.bitwiseAND(_LENGTH_MASK),
    )


def _entries(text: bytes, boundaries: list[int]) -> np.ndarray:
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(text[start:end])
            for start, end in pairwise(boundaries)
        ],
        np.uint64,
    )
    return np.unique(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries))


def _gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + gear[byte]` at every byte by doubling the window up to the hash width."""
    hashes = _GEAR.take(content)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _chunk_texts(
    texts: pa.Array, sizes: ChunkSizes
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield the bytes and chunk boundaries of each text."""
    for row_slice in bounded_slices(pc.binary_length(texts), _SLICE_BYTES):
        content, offsets = flat_bytes(texts[row_slice])
        encoded_texts = [
            content[start:end].tobytes() for start, end in pairwise(offsets.tolist())
        ]
        # Zero-pad the hash window before each text so its hashes do not depend on the previous row.
        hashes = _gear_hashes(
            np.frombuffer(bytes(_HASH_BITS).join([b"", *encoded_texts]), np.uint8)
        )
        strict_matches = (
            hashes < 2**_HASH_BITS // (sizes.normal << sizes.normalisation)
        ).tobytes()
        loose_matches = (
            hashes < 2**_HASH_BITS // (sizes.normal >> sizes.normalisation)
        ).tobytes()
        end = 0
        for text in encoded_texts:
            start, end = end + _HASH_BITS, end + _HASH_BITS + len(text)
            yield text, _select_boundaries(
                strict_matches[start:end], loose_matches[start:end], sizes
            )


def _select_boundaries(
    strict_matches: bytes, loose_matches: bytes, sizes: ChunkSizes
) -> list[int]:
    """Select chunk boundaries from per-byte match flags for the strict and loose thresholds."""
    min_offset = sizes.least - 1
    target_offset = sizes.normal - 1
    max_size = sizes.most
    length = len(strict_matches)
    boundaries, pos = [0], 0
    while pos < length:
        pos = (
            strict_matches.find(1, pos + min_offset, pos + target_offset) + 1
            or loose_matches.find(1, pos + target_offset, pos + max_size) + 1
            or min(pos + max_size, length)
        )
        boundaries.append(pos)
    return boundaries
