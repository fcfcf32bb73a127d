"""Boilerplate removal by hand-made cases, and against plain Python and SQL."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import index_by_id, run_sql_definition, documents
from tests.tables import assert_same_rows
from vacancylake.llm.boilerplate import drop_boilerplate, get_host
from vacancylake.llm.queries import strip_boilerplate
from vacancylake.sources.tables import create_small_table

# Synthetic pages: (url, input text, expected text, expected number of dropped lines).
PAGES = [
    ("https://www.a.example/1", "Menu\nfirst\n\nHalf\nMenu", "first\n\nHalf", 2),
    ("https://A.example/2", "  Menu\r\nsecond\n\nHalf", "second\n\nHalf", 1),
    ("http://a.example/3?x=1", "Menu", "", 1),
    ("https://a.example/4", None, None, 0),
    ("https://b.example/1", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
    ("https://b.example/2", "", "", 0),
    ("https://c.example/", "alone", "alone", 0),
    (None, "stray\n\none", "\none", 1),
    ("not a url", "stray\n\ntwo", "\ntwo", 1),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_drops_only_lines_above_per_host_ratio(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows = [(n, url, text, "mine") for n, (url, text, _, _) in enumerate(PAGES)]
    pages = create_small_table(
        spark, rows, "doc_id int, url string, text string, site string"
    )
    actual = index_by_id(drop_boilerplate(pages, get_host("url"), max_ratio=0.5))
    assert [
        (actual[n]["text"], actual[n]["lines_dropped"]) for n in range(len(PAGES))
    ] == [page[2:] for page in PAGES]
    assert {row["site"] for row in actual.values()} == {"mine"}


def test_ratio_applies_to_any_host_size_and_counts_duplicate_pages_once(spark):
    def make_page(n):
        shared_lines = [
            line
            for line, page_count in {"Pair": 2, "Trio": 3, "Menu": 500}.items()
            if n < page_count
        ]
        return "\n".join([f"Own {n}", *shared_lines])

    rows = [
        (size, make_page(n))
        for size in (4, 50, 500)
        for n in [*range(size), *[size - 1] * 6]
    ]
    expected = []
    for host, text in rows:
        host_pages = {
            frozenset(other_text.split("\n"))
            for other_host, other_text in rows
            if other_host == host
        }
        doc_freqs = {
            line: sum(line in lines for lines in host_pages)
            for line in text.split("\n")
        }
        expected.append(
            (
                host,
                "\n".join(
                    line
                    for line, n in doc_freqs.items()
                    if n == 1 or n / len(host_pages) <= 0.005
                ),
            )
        )
    actual = drop_boilerplate(
        create_small_table(spark, rows, "host int, text string"), col("host")
    )
    assert sorted(actual.select("host", "text").collect()) == sorted(expected)
    assert {
        (4, "Own 0"),
        (4, "Own 3"),
        (50, "Own 0"),
        (500, "Own 0\nPair"),
        (500, "Own 499"),
    } <= set(expected)


def test_removes_long_shared_block_entirely(spark):
    block = "\n".join(f"line {n}" for n in range(30_000))
    actual = index_by_id(
        drop_boilerplate(
            documents(spark, [f"{block}\nown {n}" for n in range(5)]), col("source")
        )
    )
    assert [(actual[n]["text"], actual[n]["lines_dropped"]) for n in range(5)] == [
        (f"own {n}", 30_000) for n in range(5)
    ]


def test_query_matches_sql_definition(spark, corpus_dir):
    assert_same_rows(
        strip_boilerplate(spark, corpus_dir),
        run_sql_definition(corpus_dir, "strip_boilerplate"),
    )
