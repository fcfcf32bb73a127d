"""Test the corpus pipeline stages in sequence, and run all queries on empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    make_large_texts,
    documents,
    prose,
    spark_xxhash64,
    write_corpus,
)
from tests.tables import rows_of, run_queries_concurrently
from vacancylake.llm import quality, queries
from vacancylake.llm.corpus import read_corpus_table
from vacancylake.sources.scratch import materialize

QUERIES = [
    queries.shard_documents,
    queries.tokenize_documents,
    queries.strip_boilerplate,
    queries.nearest_embeddings,
    queries.group_near_duplicates,
    queries.mix_sources,
    queries.rate_quality,
    queries.group_similar_documents,
    queries.audit_source_divergence,
    queries.cluster_embeddings,
    corpus_pipeline.run,
]


def run_stages(spark, docs_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
        results.append(rows_of(docs_df))
    return results


def test_quality_stage_trains_on_large_trusted_texts_without_truncation(
    spark, tmp_path, monkeypatch
):
    texts = make_large_texts()
    models = []
    classify = quality.classify

    def record_and_classify(docs_df, model, *columns):
        models.append(model.language_model)
        return classify(docs_df, model, *columns)

    monkeypatch.setattr(quality, "classify", record_and_classify)
    input_rows = [(n, text, "en", "a", 0) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        spark, tmp_path, input_rows, [(n, 1, 0) for n in range(len(texts))]
    )
    corpus_pipeline.filter_quality(spark, documents(spark, texts[:1]), data_dir)
    training_texts = [text for text in texts if spark_xxhash64(text.encode()) % 5]
    assert (
        models[0].weights.filter("alone > 0").count()
        == len(" ".join(training_texts).split()) + 1
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = prose(0, 8)
    clean_texts = {n: prose(n) for n in range(1, 121)}
    # Synthetic bad records: low-quality text, an exact duplicate, and a duplicate with different whitespace.
    bad_texts = {
        200: "$$$ | " * 80,
        201: clean_texts[1],
        202: clean_texts[2].replace(" ", "  "),
    }
    input_rows = [
        (n, f"{text}\n{footer}", "en", "abc"[n % 3], 0)
        for n, text in (clean_texts | bad_texts).items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, input_rows, [(n, 1, 0) for n in range(1, 101)]
    )
    filtered, trimmed, deduped, mixed, encoded = run_stages(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )

    assert sorted(row["doc_id"] for row in filtered) == [*clean_texts, 201, 202]
    texts = clean_texts | bad_texts
    assert len(trimmed) == len(filtered)
    assert all(
        (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
        for row in trimmed
    )
    assert sorted(row["doc_id"] for row in deduped) == list(clean_texts)
    assert Counter(row["source"] for row in mixed) == {"a": 20, "b": 40, "c": 60}
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(row["is_lossless"] for row in encoded)
    assert sorted(map(repr, rows_of(corpus_pipeline.run(spark, data_dir)))) == sorted(
        map(repr, encoded)
    )


def test_deduplication_keeps_one_intact_copy_and_drops_emptied_rows(spark):
    articles = [prose(n) for n in range(102)]
    footer = prose(999, 8)
    texts = [f"{text}\n{footer}" for text in articles + articles[:2] * 5]
    docs_df = documents(spark, [*texts, f" \n{footer}\n"])
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_copies,
    ):
        docs_df = materialize(stage(spark, docs_df, None), "stage")
    assert sorted(docs_df.select("doc_id", "text").collect()) == list(
        enumerate(articles)
    )


def test_tokenize_overwrites_existing_output_columns(spark):
    docs_df = documents(spark, ["Hello"]).withColumns(
        dict.fromkeys(["token_ids", "n_tokens", "is_lossless"], lit("x"))
    )
    (row,) = corpus_pipeline.tokenize(spark, docs_df, None).collect()
    assert (row.n_tokens, row.is_lossless) == (len(row.token_ids), True)


def test_pipeline_handles_edge_case_rows_and_preserves_colliding_columns(
    spark, odd_corpus_dir
):
    colliding = [
        "doc",
        "keep",
        "perplexity",
        "lines_dropped",
        "row",
        "fingerprint",
        "copies",
        "copy",
        "target",
        "key",
    ]
    docs_df = read_corpus_table(spark, odd_corpus_dir, "documents").withColumns(
        dict.fromkeys(colliding, lit("mine"))
    )
    for rows in run_stages(spark, docs_df, odd_corpus_dir):
        assert {row[name] for row in rows for name in colliding} == {"mine"}


def test_each_stage_handles_unfiltered_edge_case_rows(spark, odd_corpus_dir):
    docs_df = read_corpus_table(spark, odd_corpus_dir, "documents")
    counts = {
        name: len(rows_of(stage(spark, docs_df, odd_corpus_dir)))
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert counts.pop("mixing") > 0
    assert counts == {"line_dedup": 18, "near_dedup": 11, "tokenizing": 18}


@pytest.fixture(scope="module")
def empty_results(spark, empty_corpus_dir):
    return run_queries_concurrently(
        spark, empty_corpus_dir, {query.__name__: query for query in QUERIES}
    )


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == 0
