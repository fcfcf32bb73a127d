"""Test the source divergence audit against brute-force sums over the vocabulary using arbitrary-precision integers."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    run_sql_definition,
    make_edge_case_documents,
)
from tests.tables import assert_same_rows, read_rows, rows_of
from vacancylake.llm import divergence
from vacancylake.llm.divergence import AuditOptions, audit_sources, shares
from vacancylake.llm.queries import audit_source_divergence
from vacancylake.sources.tables import create_small_table


def reference_shares(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary) + len(vocabulary)
    return [1 + 10**9 * (counts[term] + 1) // total for term in vocabulary]


def reference_audit(rows, min_documents=3, top_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for row in rows:
        text = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_freqs[row["lang"] or ""].update(set(terms))
    for lang, by_source in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_shares = reference_shares(sum(by_source.values(), Counter()), vocabulary)
        source_shares = {
            source: reference_shares(term_counts, vocabulary)
            for source, term_counts in by_source.items()
        }
        for source, term_counts in by_source.items():
            other_sources = source_shares.keys() - {source}
            pairs = {
                other: sum(
                    (p - q) ** 2 // q
                    for p, q in zip(source_shares[source], source_shares[other])
                )
                for other in other_sources
            }
            terms = {
                term: (p - q) ** 2 // q
                for term, p, q in zip(vocabulary, source_shares[source], lang_shares)
                if term_counts[term] and p > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def findings(audit):
    parts = (("pair", audit.pairs), ("term", audit.terms))
    return sorted(
        (lang, source, part, *rest)
        for part, df in parts
        for lang, source, *rest in df.collect()
    )


def test_query_matches_brute_force_and_sql_definition(spark, corpus_dir):
    result = audit_source_divergence(spark, corpus_dir)
    assert result.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert sorted(map(tuple, result.collect())) == sorted(
        reference_audit(read_rows(corpus_dir, "documents"))
    )
    assert_same_rows(result, run_sql_definition(corpus_dir, "audit_source_divergence"))


def test_matches_hand_computed_values(spark):
    rows = [
        ("x", "a", "Cat, cat2CAT"),
        ("x", "b", "dog_dog-dog"),
        ("x", None, None),
        (None, "a", "7"),
        (None, "b", ""),
    ]
    audit = audit_sources(
        create_small_table(spark, rows, "lang string, source string, text string"),
        AuditOptions(1),
    )
    # The vocabulary has two terms. Their smoothed probabilities are 4/5 and 1/5 for source a, the reverse for b,
    # and 1/2 each for both the source with no text and the language overall.
    assert findings(audit) == [
        ("", "a", "pair", "b", 0, 1),
        ("", "b", "pair", "a", 0, 1),
        ("x", "", "pair", "a", 112_499_999 + 449_999_997, 1),
        ("x", "", "pair", "b", 112_499_999 + 449_999_997, 2),
        ("x", "a", "pair", "", 2 * 179_999_999, 2),
        ("x", "a", "pair", "b", 1_799_999_991 + 449_999_999, 1),
        ("x", "a", "term", "cat", 179_999_999, 1),
        ("x", "b", "pair", "", 2 * 179_999_999, 2),
        ("x", "b", "pair", "a", 1_799_999_991 + 449_999_999, 1),
        ("x", "b", "term", "dog", 179_999_999, 1),
    ]


def test_handles_ties_and_column_name_collisions_across_slices_and_merges(
    spark, configure, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 500)
    monkeypatch.setattr(divergence, "_ENTRIES_PER_MERGE", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    tied_rows = [(20, "É é z 😀 ￮", "en", "tied", 0)] * 3
    df = create_small_table(
        spark, make_edge_case_documents() + tied_rows, DOCUMENTS_SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["shard", "term", "count", "rank", "odd.name"], lit("mine"))
    )
    actual = findings(audit_sources(df, AuditOptions(min_documents=2, top_terms=4)))
    assert actual == sorted(reference_audit(rows_of(df), 2, 4))
    assert [row[3:6:2] for row in actual if row[1:3] == ("tied", "term")] == [
        ("z", 1),
        ("É", 2),
        ("é", 3),
        ("￮", 4),
    ]


def test_shares_are_exact_when_naive_product_would_overflow():
    counts = [0, 10**10, 3 * 10**14 + 7, 10**15]
    total = 10**15 + 37
    assert shares(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 1) // total for count in counts
    ]
