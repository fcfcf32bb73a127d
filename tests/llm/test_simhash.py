"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.tables import read_rows, rows_of
from vacancylake.llm import stars
from vacancylake.llm.queries import group_near_duplicates
from vacancylake.llm.simhash import (
    SimHashOptions,
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from vacancylake.llm.span_hashes import xxh64
from vacancylake.sources.tables import create_small_table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    components = [{n} for n in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2 and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            for n in merged:
                components[n] = merged
    component_ids = [
        min({rows[n]["doc_id"] for n in group} - {None}, default=None)
        for group in components
    ]
    return Counter(zip((row["doc_id"] for row in rows), fingerprints, component_ids))


def test_span_hashes_match_xxhash_at_every_length():
    content = random.Random(0).randbytes(400)
    starts = np.arange(200)
    actual = xxh64(np.frombuffer(content, np.uint8), starts, 2 * starts, seed=42)
    assert actual.tolist() == [
        xxhash.xxh64_intdigest(content[start : 2 * start], 42) for start in range(200)
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    rows = rows_of(group_near_duplicates(spark, corpus_dir))
    assert all(re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in rows)
    actual = Counter(
        (row["doc_id"], int(row["fingerprint"], 16), row["component_id"])
        for row in rows
    )
    assert actual == reference_groups(read_rows(corpus_dir, "documents"))


@pytest.mark.parametrize(
    ("distance", "width"), [(0, 2), (1, 4), (2, 2), (2, 16), (3, 8)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, width):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    flippable_bits = [0, 1, 2, 3, 17, 31, 32, 61, 62, 63]
    masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for _ in range(50)
    ]
    hashes = (
        np.array(
            list({centre ^ mask for centre in centres for mask in masks}), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    df = create_small_table(spark, zip(hashes), "fingerprint bigint")
    actual = {
        tuple(row)
        for row in find_similar_pairs(df, SimHashOptions(3, distance, width)).collect()
    }
    assert actual == {
        (a, b)
        for a in hashes
        for b in hashes
        if a > b and ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_groups_sliding_window_texts_and_exact_duplicates_across_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(stars, "_LINKS_PER_BLOCK", 10)
    words = prose(1, 2500).split()
    df = documents(
        spark,
        [" ".join(words[n : n + 2000]) for n in range(0, 300, 2)] + [prose(2)] * 100,
    )
    actual = Counter(
        (a, b % 2**64, c) for a, b, c in find_near_duplicate_groups(df).collect()
    )
    assert actual == reference_groups(rows_of(df))


def test_keeps_one_unchanged_row_per_group_with_one_shuffle_per_join_side(
    spark, like_a_cluster
):
    df = create_small_table(
        spark, make_edge_case_documents(), DOCUMENTS_SCHEMA
    ).withColumns(
        {"row": lit(1), "fingerprint": create_map(lit("a"), lit(2)), "odd.name": lit(3)}
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(row_")
        == 2
    )
    actual = rows_of(deduped_df)
    input_rows = rows_of(df)
    assert all(row in input_rows for row in actual)
    assert Counter(row["doc_id"] for row in actual) == Counter(
        [1, 4, 5, 7, 8, 9, 10, 12, 12, None, -5]
    )
