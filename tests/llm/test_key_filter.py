"""Test that the Bloom filter has no false negatives, and few false positives unless it is saturated."""

import pytest
from pyspark.sql.functions import xxhash64

from vacancylake.llm import key_filter
from vacancylake.llm.key_filter import KeyFilter


@pytest.mark.parametrize(
    ("keys", "most_words", "most_strangers"),
    [(0, 4096, 0), (8000, 4096, 0.06), (8000, 16, 1)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, keys, most_words, most_strangers
):
    monkeypatch.setattr(key_filter, "_MOST_WORDS", most_words)
    condition = KeyFilter(spark.range(keys).select(xxhash64("id"))).condition(
        xxhash64("id")
    )
    matched_ids = {
        row.id for row in spark.range(keys + 5000).filter(condition).collect()
    }
    assert matched_ids >= set(range(keys))
    assert len(matched_ids) - keys <= most_strangers * 5000
