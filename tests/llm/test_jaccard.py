"""Test the prefix-tree similarity join against a brute-force pairwise comparison of shingle sets."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    run_sql_definition,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.tables import assert_same_rows, read_rows, rows_of
from vacancylake.llm import jaccard, prefix_tree
from vacancylake.llm.jaccard import JaccardOptions, similarity_groups
from vacancylake.llm.prefix_tree import PrefixTree
from vacancylake.llm.queries import group_similar_documents
from vacancylake.sources.tables import create_small_table


def reference_shingles(text, length):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[n : n + length])
        for n in range(max(len(words) - length + 1, bool(words)))
    }


def meets_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_groups(rows, length=5, percent=80):
    """Return the document ID, shingle count, component ID and node degree for each row."""
    shingle_sets = [reference_shingles(row["text"], length) for row in rows]
    components = [{n} for n in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if meets_threshold(shingle_sets[left], shingle_sets[right], percent):
            degrees.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for n in merged:
                    components[n] = merged
    component_ids = [
        min({rows[n]["doc_id"] for n in group} - {None}, default=None)
        for group in components
    ]
    return [
        (row["doc_id"], len(shingle_sets[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


SMALL_SETS = st.lists(st.sets(st.integers(-6, 6), min_size=1), max_size=12)


@given(SMALL_SETS, SMALL_SETS, st.sampled_from([1, 50, 80, 100]))
def test_prefix_tree_join_matches_brute_force(indexed_sets, probes, percent):
    left, right = (
        [np.array(sorted(members)) for members in side]
        for side in (indexed_sets, probes)
    )
    actual = PrefixTree(left).join(right, percent)
    assert actual.tolist() == [
        [meets_threshold(indexed, probe, percent) for probe in probes]
        for indexed in indexed_sets
    ]


def test_join_reads_shared_prefix_once_and_prunes_subtrees(monkeypatch):
    visited = []
    count_among = prefix_tree._ProbeIndex.count_among
    monkeypatch.setattr(
        prefix_tree._ProbeIndex,
        "count_among",
        lambda index, elements, probes: visited.extend(elements)
        or count_among(index, elements, probes),
    )
    tree = PrefixTree([np.append(np.arange(2000), 5000 + n) for n in range(50)])
    assert tree.join([np.arange(2000)], 80).all()
    assert len(visited) == 2000 + 50
    visited.clear()
    assert not tree.join([np.arange(1000, 3000)], 80).any()
    assert max(visited) < 1000


def test_query_matches_brute_force_and_sql_definition(spark, corpus_dir):
    result_df = group_similar_documents(spark, corpus_dir)
    assert_same_rows(
        result_df, run_sql_definition(corpus_dir, "group_similar_documents")
    )
    actual = Counter(map(tuple, result_df.collect()))
    assert actual == Counter(
        row[:3] for row in reference_groups(read_rows(corpus_dir, "documents"))
    )


def test_dense_clusters_chains_and_shared_passages_across_tiles(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 4000)
    monkeypatch.setattr(jaccard, "_PACK_SHINGLES", 1000)
    rng = random.Random(1)
    chain_words = prose(1, 900).split()
    texts = [
        apply_random_edits(prose(2, 150), rng, rng.randrange(5)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 800, 9)]
    texts += [f"{prose(3, 100)} {prose(100 + n, n)}" for n in range(60)]
    texts += [prose(4)] * 100
    rng.shuffle(texts)
    df = documents(spark, texts)
    expected = reference_groups(rows_of(df))
    assert 20 < len({row[2] for row in expected}) < 150
    assert Counter(
        map(tuple, similarity_groups(df, count_links=True).collect())
    ) == Counter(expected)


def test_threshold_boundary_with_edge_case_rows_and_column_name_collisions(spark):
    words = [f"w{n}" for n in range(40)]
    # These texts have 12, 20 and 34 bigram shingles, so consecutive pairs score exactly 60% and just under 60%.
    boundary_rows = [
        (30 + n, " ".join(words[:length]), None, None, 0)
        for n, length in enumerate([13, 21, 35])
    ]
    df = create_small_table(
        spark, make_edge_case_documents() + boundary_rows, DOCUMENTS_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(
            ["size", "node", "text_id", "component_id", "odd.name"], lit("mine")
        )
    )
    actual = similarity_groups(
        df, JaccardOptions(shingle_words=2, percent=60), count_links=True
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_groups(rows_of(df), 2, 60))
    assert {
        (30, 12, 30, 1),
        (31, 20, 30, 1),
        (32, 34, 32, 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
    } <= set(map(tuple, actual))


def test_rejects_invalid_options():
    with pytest.raises(ValueError):
        JaccardOptions(percent=0)
