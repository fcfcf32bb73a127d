"""SentencePiece encoding and decoding of DataFrames. Neither shuffles; the compiled vocabulary is broadcast."""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col

from vacancylake.llm.batches import (
    bounded_slices,
    broadcast_with_code,
    delimited,
    flat_bytes,
    pickle_by_value,
)
from vacancylake.llm.corpus import unused_column_name
from vacancylake.llm.piece_model import Piece, PieceType, PieceModel
from vacancylake.llm.transducer import Lexicon, Normaliser
from vacancylake.sources.filesystem import FileSystemPath

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_SIZE = 1 << 22
_LATTICE_BYTES = 1 << 18


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the model at `path` from any file system. Defaults to `DEFAULT_MODEL` in the local `TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return PieceModel.parse(FileSystemPath(spark, path).read_bytes())


def encode(documents: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Tokenize each full text, adding `token_ids`, `n_tokens` and `is_lossless` (whether the text round-trips).

    No BOS or EOS token is added. An empty text has no ids, and a null text is null in all three columns.
    Encoding is lossy if the model's normaliser changes the text; even an identity normaliser
    treats U+2581 as a space. All rows are preserved, including duplicates, and empty input gives empty
    output. The three new columns overwrite existing columns of the same name; all others pass through.
    """
    codec_broadcast = broadcast_with_code(
        documents.sparkSession, (_Encoder(model), _Decoder(model))
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = codec_broadcast.value
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch), _SLICE_SIZE):
                ids = encoder.encode(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [ids, pc.equal(decoder.decode(ids), batch[row_slice])],
                    ["ids", "same"],
                )

    temp_col = unused_column_name(documents, "encoded")
    ids = col(temp_col)["ids"]
    is_lossless = col(temp_col)["same"]
    return (
        documents.withColumn(
            temp_col,
            arrow_udf(pickle_by_value(encode_batches), "ids array<int>, same boolean")(
                text
            ),
        )
        .withColumns(
            {
                "token_ids": ids,
                "n_tokens": array_size(ids).cast("bigint"),
                "is_lossless": is_lossless,
            }
        )
        .drop(temp_col)
    )


def decode(
    sequences: DataFrame,
    model: PieceModel,
    token_ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Decode each array of token ids into the `text` column. A null array decodes to null.

    Control ids produce no output. Null, unknown and out-of-range ids decode to the model's unknown-token
    string, and each fallback byte that is invalid UTF-8 decodes to U+FFFD. Duplicate rows are preserved and
    empty input gives empty output. An existing `text` column is overwritten; all others pass through.
    """
    decoder_broadcast = broadcast_with_code(sequences.sparkSession, _Decoder(model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(pc.list_value_length(batch), _SLICE_SIZE):
                yield decoder_broadcast.value.decode(batch[row_slice])

    return sequences.withColumn(
        text, arrow_udf(pickle_by_value(decode_batches), "string")(token_ids)
    )


class _Encoder:
    """Splits texts at boundaries shared by all lattice paths, and encodes each distinct segment of a batch once."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)

    def encode(self, texts: pa.Array) -> pa.Array:
        content, text_offsets = flat_bytes(self._normaliser.apply(texts))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._lexicon.cut_points(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = delimited(content, boundaries).dictionary_encode()
        distinct_paths = pa.chunked_array(
            self._solve(segments.dictionary), pa.list_(pa.int32())
        )
        paths = distinct_paths.combine_chunks().take(segments.indices)
        offsets = paths.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, paths.values, mask=texts.is_null())

    def _solve(self, segments: pa.Array) -> Iterator[pa.Array]:
        for row_slice in bounded_slices(pc.binary_length(segments), _LATTICE_BYTES):
            ids, offsets = self._lexicon.shortest_paths(
                *flat_bytes(segments[row_slice])
            )
            yield pa.ListArray.from_arrays(offsets, ids)


class _Decoder:
    """The inverse of the lexicon. Decoding is deterministic, so it needs only one lookup per token id."""

    def __init__(self, model: PieceModel):
        kinds = [piece.kind for piece in model.pieces]
        surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
        prefix = b" " if model.adds_prefix or model.squeezes_spaces else b""
        leading_surfaces = [
            text.removeprefix(prefix) if kind == PieceType.NORMAL else text
            for text, kind in zip(surfaces, kinds)
        ]
        self._surfaces = pa.array(
            [*surfaces, *leading_surfaces, b"\xff"], pa.large_binary()
        )
        self._is_visible = np.array(kinds) != PieceType.CONTROL
        self._continues = np.array([b"\x80" <= text < b"\xc0" for text in surfaces])
        self._unknown = kinds.index(PieceType.UNKNOWN)

    def decode(self, sequences: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int32
        )
        starts = np.cumulative_sum(
            pc.list_value_length(sequences).fill_null(0).to_numpy(),
            include_initial=True,
        )

        # A control id terminates the preceding character, so a UTF-8 continuation byte right after it is invalid.
        is_visible = self._is_visible[ids]
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        invalid_continuations = after_control[self._continues[ids[after_control]]]

        visible_positions = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, starts[:-1])
        ]
        ids[first_visible[first_visible < starts[1:]]] += vocab_size
        ids[invalid_continuations] = 2 * vocab_size

        content, offsets = flat_bytes(self._surfaces.take(ids))
        return pc.if_else(
            sequences.is_null(), None, _decode_utf8(delimited(content, offsets[starts]))
        )


def _get_surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    match piece.kind:
        case PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        case PieceType.UNKNOWN:
            return model.unknown_surface.encode()
        case PieceType.CONTROL:
            return b""
    return piece.text.encode()


def _decode_utf8(contents: pa.Array) -> pa.Array:
    try:
        return contents.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            content.decode(errors="surrogateescape") for content in contents.to_pylist()
        )
        return pa.array(
            [
                re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ]
        )
