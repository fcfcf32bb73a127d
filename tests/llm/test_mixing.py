"""Test source targets against iterative reallocation, and check sample sizes and inclusion odds."""

import math
import re
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import spark_xxhash64
from tests.tables import assert_same_rows, read_rows, rows_of
from vacancylake.llm.corpus import read_corpus_table, word_count
from vacancylake.llm.mixing import (
    MixOptions,
    cycling_weights,
    named_weights,
    plan_mix,
    repeat_copies,
)
from vacancylake.llm.queries import mix_sources
from vacancylake.sources.tables import create_small_table


def reference_word_count(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(documents):
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += reference_word_count(row["text"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                source
                for source in weights
                if weights[source] * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    rows = rows_of(
        plan_mix(
            docs_df.withColumn("share", lit("mine")),
            word_count("text"),
            cycling_weights(1, 2, 3),
        )
    )
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    assert len(rows) == docs_df.count()
    for source, target in reference_targets(rows).items():
        source_rows = by_source[source]
        sizes, copies = [reference_word_count(row["text"]) for row in source_rows], [
            row["copies"] for row in source_rows
        ]
        assert all(
            row["target"] == pytest.approx(target) and row["source_size"] == sum(sizes)
            for row in source_rows
        )
        assert (
            abs(sum(size * n for size, n in zip(sizes, copies)) - target)
            <= max(sizes) / 2 + 1e-6
        )
        assert max(copies) - 1 <= min(copies) <= max(copies) <= 3
        assert {row["share"] for row in source_rows} == {"mine"}


def test_query_reports_word_counts_and_is_deterministic(spark, corpus_dir, configure):
    first_run = rows_of(mix_sources(spark, corpus_dir))
    documents = read_rows(corpus_dir, "documents")
    targets = reference_targets(documents)
    assert Counter(
        (row["doc_id"], row["size"], round(row["target"], 3)) for row in first_run
    ) == Counter(
        (
            row["doc_id"],
            reference_word_count(row["text"]),
            round(targets[row["source"]], 3),
        )
        for row in documents
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in first_run)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(mix_sources(spark, corpus_dir), first_run)


def test_samples_documents_in_pareto_rank_order(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    expected = {}

    def compute_pareto_rank(doc_id):
        id_hash = struct.pack("<q", spark_xxhash64(struct.pack("<q", doc_id)))
        draw = (
            spark_xxhash64(struct.pack("<i", 0), id_hash) % 2**64 // 2**12 + 0.5
        ) / 2**52
        return draw / (1 - draw) / math.log1p(sizes[doc_id])

    for source, target in reference_targets(documents).items():
        sizes = {
            row["doc_id"]: reference_word_count(row["text"])
            for row in documents
            if row["source"] == source
        }
        base_copies, remaining_words = divmod(target, sum(sizes.values()))
        for doc_id in sorted(sizes, key=compute_pareto_rank):
            expected[doc_id] = base_copies + (sizes[doc_id] / 2 < remaining_words)
            remaining_words -= sizes[doc_id]
    assert (
        dict(mix_sources(spark, sample_dir).select("doc_id", "copies").collect())
        == expected
    )


def test_repeat_copies_overwrites_only_existing_copy_column(spark):
    plan_df = create_small_table(
        spark,
        [(1, 2, "mine"), (2, 0, "mine"), (3, None, "mine")],
        "id int, copies int, copy string",
    )
    assert sorted(repeat_copies(plan_df).collect()) == [(1, 2, 1), (1, 2, 2)]


def test_sample_has_fixed_size_and_follows_inclusion_odds(spark, like_a_cluster):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    inclusion_odds = when(col("doc_id") % 2 == 0, 6.0).otherwise(1.0)
    plan_df = plan_mix(docs_df, lit(1), lit(1), inclusion_odds, MixOptions(volume=1.4))
    copies = dict(repeat_copies(plan_df).groupBy(col("doc_id") % 2).count().collect())
    assert copies[0] + copies[1] == 28_000
    # Inclusion probabilities of 0.6 and 0.2 give the required sample size and an odds ratio of 6:1.
    assert copies[0] == pytest.approx(16_000, abs=120)


def test_handles_capped_and_unlisted_sources_and_null_sizes(spark):
    input_rows = [
        (1, "small", 10),
        (2, "large", 1000),
        (3, "unlisted", 500),
        (4, None, None),
        (5, "small", -4),
    ]
    docs_df = create_small_table(
        spark, input_rows, "doc_id int, source string, size int"
    )
    weight = named_weights({"small": 5, "large": 1, None: 1})
    plan_df = plan_mix(
        docs_df, col("size"), weight, lit(None), MixOptions(volume=2, max_copies=2)
    )
    actual = {row.doc_id: (row.target, row.copies) for row in plan_df.collect()}
    assert actual == {1: (20, 2), 2: (2000, 2), 3: (0, 0), 4: (0, 0), 5: (20, 2)}
