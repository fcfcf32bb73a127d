"""Reads a SentencePiece model file, which is a small protocol buffer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Whitespace markers in its `text` are replaced with spaces."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id, and the settings needed for encoding."""

    pieces: list[Piece]
    is_bpe: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialized model. Raise `ValueError` for unsupported models, which would encode text incorrectly."""
        fields = list(_fields(content))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        if trainer.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE) or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        texts = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
        if trainer.get(_ALGORITHM) == _BPE and not texts.issuperset("".join(texts)):
            raise ValueError("every character of a BPE model's pieces must be a piece")
        return cls(
            pieces,
            is_bpe=trainer.get(_ALGORITHM) == _BPE,
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
