"""Tests that parsing, the most expensive load step, is balanced across all cores regardless of file layout."""

from collections import Counter

import pytest
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, when

from tests.tables import at, make_df, payload, record
from vacancylake.plans import load
from vacancylake.sources.files import read_files
from vacancylake.store.store import open_working_store


def assert_balanced(df):
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    assert len(row_counts) >= cores and len(row_counts) % cores == 0
    assert max(row_counts.values()) < 2 * min(row_counts.values())


@pytest.fixture
def ordered_feed(spark, tmp_path):
    """Return a feed with one file per core, the first half collected in July and the rest in August."""
    cores = spark.sparkContext.defaultParallelism
    template_df = make_df(spark, "source_records", [record(1, payload(1))])
    timestamp = when(col("id") < 200 * cores, lit(at("2026-07-15"))).otherwise(
        lit(at("2026-08-15"))
    )
    df = spark.range(0, 400 * cores, 1, cores).crossJoin(broadcast(template_df))
    df.withColumns({"record_id": col("id"), "collected_at": timestamp}).drop(
        "id"
    ).write.parquet(f"{tmp_path}/feed")
    return spark.read.parquet(f"{tmp_path}/feed")


@pytest.fixture
def offered(monkeypatch):
    """Replace `prepare_load` with a no-op stub and capture the records passed to each call."""
    captured_dfs = []

    def fake_prepare_load(_store, base, records, _options):
        captured_dfs.append(records)
        return base.followed_by({})

    monkeypatch.setattr(load, "prepare_load", fake_prepare_load)
    return captured_dfs


def test_pending_batches_are_parsed_on_all_cores(spark, ordered_feed, offered):
    load.prepare_pending_load(
        open_working_store(spark, None), ordered_feed.filter("month(collected_at) = 8")
    )
    assert_balanced(*offered)


def test_each_backfill_month_is_parsed_on_all_cores(spark, ordered_feed, offered):
    load.load_by_month(open_working_store(spark, None), ordered_feed)
    july_df, august_df = offered
    assert_balanced(july_df)
    assert_balanced(august_df)


def test_json_lines_are_parsed_on_all_cores(spark, tmp_path):
    path = tmp_path / "jobs.jsonl"
    path.write_text(
        "\n".join(map(payload, range(200 * spark.sparkContext.defaultParallelism)))
    )
    assert_balanced(read_files(spark, {str(path): "manual"}, lit(at("2026-07-15"))))
