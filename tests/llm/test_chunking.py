"""Test content-defined chunking against a byte-by-byte reference, and containment scores for edited texts."""

from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents, prose
from vacancylake.llm.chunking import (
    ChunkSizes,
    as_hex,
    chunk_boundaries,
    containment,
    fingerprint,
)
from vacancylake.sources.tables import create_small_table

GEAR = [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)]


def reference_boundaries(content, sizes):
    boundaries = [0]
    rolling_hash = GEAR[0] * (2**32 - 1)
    for end, byte in enumerate(content, 1):
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**32
        length = end - boundaries[-1]
        zero_bits = (
            sizes.normal.bit_length()
            - 1
            + (sizes.normalisation if length < sizes.normal else -sizes.normalisation)
        )
        if (
            end == len(content)
            or length == sizes.most
            or length >= sizes.least
            and rolling_hash >> (32 - zero_bits) == 0
        ):
            boundaries.append(end)
    return boundaries


def reference_chunks(text):
    content = text.encode()
    return {
        content[start:end]
        for start, end in pairwise(reference_boundaries(content, ChunkSizes()))
    }


def compute_containment(spark, pairs):
    df = create_small_table(spark, pairs, "part string, whole string")
    return [
        row[0]
        for row in df.select(
            containment(fingerprint("part"), fingerprint("whole"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sizes", [ChunkSizes(), ChunkSizes(4, 16, 20, 2), ChunkSizes(256, 1024, 8192, 0)]
)
def test_boundaries_match_rolling_hash_reference(spark, sizes):
    df = create_small_table(
        spark, make_edge_case_documents(), DOCUMENTS_SCHEMA
    ).coalesce(1)
    for text, boundaries in df.select(
        "text", chunk_boundaries("text", sizes)
    ).collect():
        assert boundaries == reference_boundaries((text or "").encode(), sizes)


def test_containment_weights_distinct_chunks_by_length_and_is_shift_resistant(spark):
    text, other = prose(1, 1000), prose(2, 1000)
    pairs = [
        (text, text),
        (text, "é" + text),
        (text, other + text + other),
        (text + other, text),
        (text, other),
    ]
    actual = compute_containment(spark, pairs)
    for (part, whole), score in zip(pairs, actual, strict=True):
        part_chunks = reference_chunks(part)
        assert score == pytest.approx(
            sum(map(len, part_chunks & reference_chunks(whole)))
            / sum(map(len, part_chunks))
        )
    assert actual == pytest.approx([1, 1, 1, 0.5, 0], abs=0.06)


def test_containment_of_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", None),
        ("a", "a"),
        ("a", "b"),
        ("x" * 10_240, "x" * 2560),
    ]
    assert compute_containment(spark, pairs) == [1, 0, 0, 1, 0, 1]


def test_fingerprint_is_independent_of_row_position(spark):
    df = create_small_table(
        spark, zip([prose(1), prose(2), prose(1), None, ""]), "text string"
    ).coalesce(1)
    first, other, duplicate, null, empty = (
        row[0] for row in df.select(as_hex(fingerprint(col("text")))).collect()
    )
    assert first == duplicate != other
    assert sum(
        int(first[offset + 12 : offset + 16], 16) for offset in range(0, len(first), 16)
    ) == len(prose(1).encode())
    assert null == empty == ""


def test_handles_empty_input(spark):
    assert compute_containment(spark, []) == []
