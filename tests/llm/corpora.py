"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from tests.tables import rows_of
from vacancylake.definitions import sql_definition
from vacancylake.sources.tables import create_small_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def prose(seed, words=120):
    """Generate sentences, three per line, that alternate random pseudowords with English stop words."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "lo", "mi", "nu", "ré", "sa", "ti", "vo", "zü"]
    parts = []
    for position in range(1, words + 1):
        word = (
            "".join(rng.choices(syllables, k=4))
            if position % 2
            else rng.choice(["the", "of", "and", "to"])
        )
        parts.append(
            word + (".\n" if position % 27 == 0 else ". " if position % 9 == 0 else " ")
        )
    return "".join(parts).strip()


def make_large_texts():
    """Generate 600 texts (about 24 MB in total), each made of four long words unique to that text."""
    return [
        " ".join(f"{n}-{position}-" + "balo" * 2500 for position in range(4))
        for n in range(600)
    ]


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n\r\x0b\x0c", None, None),
        (4, "One", "en", "b"),
        (5, "TWO  words", "en", "b"),
        (6, "two\nWORDS", "fr", None),
        (7, "Émile 😀 \x00     日本語 \x85 end", "fr", "é"),
        (8, prose(8, 70_000), "en", "a"),
        (9, "x" * 100_000, "en", "B"),
        (10, prose(10), "en", "a"),
        (10, prose(10), "en", "a"),
        (11, prose(10), "en", "b"),
        (12, prose(12), "en", "b"),
        (12, prose(13), "en", "b"),
        (None, prose(12), "en", "b"),
        (None, prose(14), None, "b"),
        (None, None, None, None),
        (-5, prose(15), "en", "a"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def documents(spark, texts, source="site"):
    """Create a documents DataFrame from `texts`, with ids starting at 0."""
    return create_small_table(
        spark,
        [(n, text, "en", source, None) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def write_corpus(
    spark, data_dir, documents=(), labels=(), embeddings=(), conversations=()
):
    """Write the corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "embeddings": (embeddings, "vec_id bigint, embedding array<float>"),
        "conversations": (
            conversations,
            "conv_id bigint, turn bigint, role string, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            create_small_table(spark, rows, schema).toArrow(),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_sql_definition(data_dir, name):
    """Run the SQL definition `name` in DuckDB against the documents in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql_definition(name)).to_arrow_table().to_pylist()


def index_by_id(df, key="doc_id"):
    return {row[key]: row for row in rows_of(df)}


def spark_xxhash64(*values):
    """Compute Spark's `xxhash64` for values passed as bytes."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)
