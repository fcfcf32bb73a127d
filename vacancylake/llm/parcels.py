"""Shuffle columns of 64-bit values as compressed blocks, one per destination shard.

A shard is a hash range. Shuffling the same values as individual rows would take several times the disk space and time.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import bounded_slices, pickle_by_value
from vacancylake.llm.sorted_hashes import sort_with_indices, is_sorted

# Number of leading hash bits that determine the shard.
SHARD_BITS = 18

SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int32(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
    }
)

# Keep Arrow batches small: the JVM and Python each hold several off-heap copies of a batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

# Column encodings: frame of reference (offsets from the minimum), delta (for sorted columns), dictionary and sparse.
# Sparse encoding, for mostly zero columns, stores a bitmap of all entries and offsets only for the non-zero ones.
_DISTANCES, _STEPS, _CODES, _SPARSE = range(4)
_MOST_DISTANCE = 1 << 40
_LEAST_SPARSE_DISTANCE = 1 << 16

_COMPRESSION_SAMPLE_BYTES = 1 << 13
_ENTRIES_PER_BATCH = 1 << 15


class ShuffleBlock(NamedTuple):
    """A compressed block of `size` entries of one `kind`, sent from shard `sender` to shard `shard`."""

    kind: str
    shard: int
    sender: int
    size: int
    content: bytes

    def columns(self) -> np.ndarray:
        """Decode the block's columns as int64. View a column as float64 to recover doubles."""
        dictionary, encoded_columns = pickle.loads(self.content)
        decoded = np.empty((len(encoded_columns), self.size), np.int64)
        _decode_columns(decoded, [self.size], [(dictionary, encoded_columns)])
        return decoded


def pack(kind: str, shard: int, sender: int, *columns: np.ndarray) -> ShuffleBlock:
    """Pack non-empty columns into one block. Sorted, small or repeated values compress best."""
    return next(pack_blocks(kind, [(shard, sender, len(columns[0]))], *columns))


def pack_blocks(
    kind: str, headers: list[tuple[int, int, int]], *columns: np.ndarray
) -> Iterator[ShuffleBlock]:
    """Pack consecutive slices of the columns into one block per `(shard, sender, size)` in `headers`.

    Columns are encoded for all blocks at once, because NumPy call overhead dominates for small blocks.
    """
    if not headers:
        return
    arrays = [column.view(np.int64) for column in columns]
    sizes = [size for _, _, size in headers]
    encodings = [_choose_encoding(array) for array in arrays]
    dictionaries = [b""] * len(headers)
    if dict_column_indices := [
        i for i, encoding in enumerate(encodings) if encoding == _CODES
    ]:
        codes = np.stack([arrays[i] for i in dict_column_indices])
        dictionaries = [
            _dictionary_encode(codes[:, span]) for span in _sizes_to_slices(sizes)
        ]
        for i, array in zip(dict_column_indices, codes, strict=True):
            arrays[i] = array
    encoded_columns = (
        _encode_column(array, encoding, sizes)
        for array, encoding in zip(arrays, encodings, strict=True)
    )
    for header, dictionary, *chunks in zip(
        headers, dictionaries, *encoded_columns, strict=True
    ):
        yield ShuffleBlock(kind, *header, pickle.dumps((dictionary, chunks)))


def deal(
    kind: str, num_shards: int, sender: int, *columns: np.ndarray
) -> Iterator[ShuffleBlock]:
    """Sort entries by the hash in the first column and range-partition them into one block per non-empty shard."""
    keys, *value_arrays = (column.view(np.int64) for column in columns)
    if not is_sorted(keys):
        keys, sort_indices = sort_with_indices(keys)
        value_arrays = [array.take(sort_indices) for array in value_arrays]
    sizes = np.diff(
        find_shard_boundaries(keys, num_shards), prepend=0, append=len(keys)
    ).tolist()
    return pack_blocks(
        kind,
        [(shard, sender, size) for shard, size in enumerate(sizes) if size],
        keys,
        *value_arrays,
    )


def opened(blocks: list[ShuffleBlock], kind: str, num_columns: int) -> np.ndarray:
    """Decode and concatenate the columns of all blocks of the given kind, ordered by sender."""
    decoded = remaining = np.empty(
        (num_columns, sum(block.size for block in blocks if block.kind == kind)),
        np.int64,
    )
    for batch in iter_block_batches(blocks, kind):
        sizes = [block.size for block in batch]
        _decode_columns(
            remaining[:, : sum(sizes)],
            sizes,
            [pickle.loads(block.content) for block in batch],
        )
        remaining = remaining[:, sum(sizes) :]
    return decoded


def iter_block_batches(
    blocks: list[ShuffleBlock], kind: str
) -> Iterator[list[ShuffleBlock]]:
    """Yield blocks of the given kind, ordered by sender, in batches sized to fit the CPU cache."""
    sorted_blocks = _get_sorted_blocks(blocks, kind)
    for span in bounded_slices(
        pa.array([block.size for block in sorted_blocks], pa.int64()),
        _ENTRIES_PER_BATCH,
    ):
        yield sorted_blocks[span]


def build_reply_blocks(
    blocks: list[ShuffleBlock], kind: str, *columns: np.ndarray
) -> Iterator[ShuffleBlock]:
    """Pack one reply per entry returned by `opened`. Each sender decodes replies in the order it sent its entries."""
    headers = [
        (block.sender, block.shard, block.size)
        for block in _get_sorted_blocks(blocks, kind)
    ]
    return pack_blocks(kind, headers, *columns)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the id of the shard whose hash range contains each key."""
    return (
        (keys >> 64 - SHARD_BITS) + 2 ** (SHARD_BITS - 1)
    ) * num_shards >> SHARD_BITS


def shard_id_column(key: Column, num_shards: int) -> Column:
    """Return the Spark column expression equivalent to `get_shard_ids`."""
    return shiftright(
        (shiftright(key, 64 - SHARD_BITS) + 2 ** (SHARD_BITS - 1)) * num_shards,
        SHARD_BITS,
    ).cast("int")


def find_shard_boundaries(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the start offset in the sorted keys of every shard except the first."""
    leading_bits = ((np.arange(1, num_shards) << SHARD_BITS) - 1) // num_shards - 2 ** (
        SHARD_BITS - 1
    )
    upper_bounds = leading_bits << 64 - SHARD_BITS | 2 ** (64 - SHARD_BITS) - 1
    return np.searchsorted(keys, upper_bounds, side="right")


def map_shards(
    func: Callable[[list[ShuffleBlock]], Iterable[tuple]],
    blocks: DataFrame,
    schema: pa.Schema = SHUFFLE_BLOCK_SCHEMA,
) -> DataFrame:
    """Group blocks by shard, apply `func` to each group and return the resulting rows."""

    def process_shard(group: pa.Table) -> pa.Table:
        return to_arrow_table(func(blocks_from_rows(group)), schema)

    return blocks.groupBy("shard").applyInArrow(
        pickle_by_value(process_shard), from_arrow_schema(schema)
    )


def map_blocks(
    func: Callable[[list[ShuffleBlock]], Iterable[ShuffleBlock]], blocks: DataFrame
) -> DataFrame:
    """Apply `func` to each block. Like `map_shards` without the shuffle, for input with one block per shard."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks_from_rows(batch):
                yield from to_arrow_table(func([block])).to_batches()

    return blocks.mapInArrow(
        pickle_by_value(process_batches), from_arrow_schema(SHUFFLE_BLOCK_SCHEMA)
    )


def blocks_from_rows(rows: pa.Table | pa.RecordBatch) -> list[ShuffleBlock]:
    """Convert Arrow rows containing the `SHUFFLE_BLOCK_SCHEMA` columns to blocks."""
    return [
        ShuffleBlock(**row)
        for row in rows.select(SHUFFLE_BLOCK_SCHEMA.names).to_pylist()
    ]


def to_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = SHUFFLE_BLOCK_SCHEMA
) -> pa.Table:
    """Convert blocks, or other tuples in `schema` field order, to an Arrow table for Spark."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _get_sorted_blocks(blocks: list[ShuffleBlock], kind: str) -> list[ShuffleBlock]:
    return sorted(
        (block for block in blocks if block.kind == kind),
        key=lambda block: block.sender,
    )


def _sizes_to_slices(sizes: list[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]


def _choose_encoding(column: np.ndarray) -> int:
    """Choose a column's encoding from its sort order, value range and sparsity."""
    if is_sorted(column):
        return _STEPS
    value_range = int(column.max()) - int(column.min())
    if value_range >= _MOST_DISTANCE:
        return _CODES
    return (
        _SPARSE
        if value_range >= _LEAST_SPARSE_DISTANCE
        and 2 * np.count_nonzero(column) < len(column)
        else _DISTANCES
    )


def _dictionary_encode(columns: np.ndarray) -> bytes:
    """Replace values with their dictionary indices in place and return the serialized dictionary."""
    encoded = pa.array(columns.ravel()).dictionary_encode()
    columns[:] = encoded.indices.to_numpy().reshape(columns.shape)
    return encoded.dictionary.to_numpy().tobytes()


def _encode_column(column: np.ndarray, encoding: int, sizes: list[int]) -> list[tuple]:
    """Encode a column as one `(encoding, minimum, byte planes, value count, bitmap)` chunk per block.

    A byte plane holds the bytes of equal significance from every value; unused high-order planes are omitted.
    Planes are compressed only if that makes them smaller, and compression is skipped if a leading sample does not
    shrink. The count is the number of values in the planes. For sparse columns, the bitmap marks their positions.
    """
    spans = _sizes_to_slices(sizes)
    codec = pa.Codec("zstd")
    starts = [span.start for span in spans]
    if encoding == _SPARSE:
        is_stored = column != 0
        is_stored[starts] = True
        dense_chunks = _encode_column(
            column.compress(is_stored),
            _DISTANCES,
            [int(np.count_nonzero(is_stored[span])) for span in spans],
        )
        bitmaps = (
            _compress_plane(codec, np.packbits(is_stored[span]).tobytes())
            for span in spans
        )
        return [
            (encoding, *fields, bitmap)
            for (_, *fields, _), bitmap in zip(dense_chunks, bitmaps, strict=True)
        ]
    minimums = np.minimum.reduceat(column, starts)
    if encoding == _STEPS:
        residuals = np.empty(len(column), np.int64)
        np.subtract(column[1:], column[:-1], out=residuals[1:])
        residuals[starts] = 0
    else:
        residuals = column - (
            minimums.repeat(sizes) if np.ptp(minimums) else minimums[0]
        )
    widths = [
        (maximum.bit_length() + 7) // 8
        for maximum in np.maximum.reduceat(residuals.view(np.uint64), starts).tolist()
    ]
    chunks = [
        (encoding, minimum, [], size, b"")
        for minimum, size in zip(minimums.tolist(), sizes, strict=True)
    ]
    for byte_index in range(max(widths)):
        plane = residuals.astype(np.uint8).tobytes()
        residuals >>= 8
        sample = plane[:_COMPRESSION_SAMPLE_BYTES]
        is_incompressible = len(codec.compress(sample)) >= len(sample)
        for (_, _, planes, _, _), span, width in zip(
            chunks, spans, widths, strict=True
        ):
            if byte_index < width:
                planes.append(
                    plane[span]
                    if is_incompressible
                    else _compress_plane(codec, plane[span])
                )
    return chunks


def _compress_plane(codec: pa.Codec, plane: bytes) -> bytes:
    return min(plane, codec.compress(plane, asbytes=True), key=len)


def _decompress_plane(codec: pa.Codec, length: int, plane: bytes | None) -> bytes:
    """Restore a byte plane written by `_compress_plane`. A missing plane decodes to all zeros."""
    if plane is None:
        return bytes(length)
    return (
        plane if len(plane) == length else codec.decompress(plane, length, asbytes=True)
    )


def _decode_columns(out: np.ndarray, sizes: list[int], payloads: list[tuple]) -> None:
    """Decode block payloads of the given sizes and write their concatenated columns to `out`."""
    spans, codec, (dictionaries, encoded_blocks) = (
        _sizes_to_slices(sizes),
        pa.Codec("zstd"),
        zip(*payloads, strict=True),
    )
    for column, *chunks in zip(out, *encoded_blocks, strict=True):
        _, _, planes, counts, _ = zip(*chunks, strict=True)
        remaining = (
            _merge_byte_planes(codec, counts, planes)
            .astype(np.uint64, copy=False)
            .view(np.int64)
        )
        for span, dictionary, (encoding, minimum, _, count, bitmap) in zip(
            spans, dictionaries, chunks, strict=True
        ):
            dest = column[span]
            residuals = remaining[:count]
            remaining = remaining[count:]
            if encoding == _CODES:
                dest[:] = np.frombuffer(dictionary, np.int64)[minimum:].take(residuals)
            elif encoding == _STEPS:
                residuals[0] = minimum
                residuals.cumsum(out=dest)
            elif encoding == _SPARSE:
                is_stored = np.unpackbits(
                    np.frombuffer(
                        _decompress_plane(codec, (len(dest) + 7) // 8, bitmap), np.uint8
                    )
                ).view(bool)
                dest[:] = 0
                dest[np.flatnonzero(is_stored)] = residuals + minimum
            else:
                np.add(residuals, minimum, out=dest)


def _merge_byte_planes(
    codec: pa.Codec, counts: Sequence[int], planes: Sequence[list[bytes]]
) -> np.ndarray:
    """Rebuild unsigned integers from each block's byte planes. Pairwise merging is faster than writing single bytes."""
    decompress = partial(_decompress_plane, codec)
    parts = [
        np.frombuffer(b"".join(map(decompress, counts, plane_group)), np.uint8)
        for plane_group in zip_longest(*planes)
    ]
    while len(parts) > 1:
        width, merged = parts[0].itemsize, []
        for low, high in zip(parts[::2], parts[1::2], strict=False):
            combined = high.astype(f"u{2 * width}")
            combined <<= 8 * width
            combined |= low
            merged.append(combined)
        parts = merged + parts[2 * len(merged) :]
    return parts[0] if parts else np.zeros(sum(counts), np.uint64)
