"""Test shard assignment against the optimal partitioning computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpora import documents, prose
from tests.tables import assert_same_rows, read_rows, rows_of
from vacancylake.llm.queries import shard_documents
from vacancylake.llm.sharding import assign_shards, write_shards
from vacancylake.sources.tables import create_small_table


def optimal_capacity(sizes, shards):
    prefix_sums = np.cumsum([0, *sizes])
    dp = prefix_sums
    for _ in range(shards - 1):
        dp = np.array(
            [
                np.maximum(dp[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return dp[-1]


def shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += max(row["size"] or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (3, 0), (7, 0), (7, 400)])
def test_minimizes_max_shard_size_with_coarse_sampling(spark, shards, hot_rows):
    rng = random.Random(shards)
    groups = [rng.randrange(600) for _ in range(800)] + [300] * hot_rows
    input_rows = [
        (n, group, int(rng.lognormvariate(4, 1))) for n, group in enumerate(groups)
    ]
    df = create_small_table(spark, input_rows, "id int, group int, size int")
    rows = rows_of(
        assign_shards(df, shards, col("size"), col("group"), lanes=5, samples_per_cut=8)
    )

    totals = Counter()
    for _, group, size in input_rows:
        totals[group] += size
    sizes = shard_sizes(rows)
    assert max(sizes.values()) == optimal_capacity(
        [totals[group] for group in sorted(totals)], shards
    )
    assert sorted(sizes) == list(range(shards))
    assignments = sorted({(row["group"], row["shard"]) for row in rows})
    assert len(assignments) == len(totals)
    assert [shard for _, shard in assignments] == sorted(
        shard for _, shard in assignments
    )


def test_fewer_groups_than_shards_with_null_groups_and_sizes(spark):
    input_rows = [("b", 5), ("b", 5), (None, 1), (None, None), ("a", -3)]
    rows = rows_of(
        assign_shards(
            create_small_table(spark, input_rows, "run string, size int"),
            8,
            col("size"),
            col("run"),
        )
    )
    assert Counter((row["run"], row["shard"]) for row in rows) == {
        (None, 0): 2,
        ("a", 1): 1,
        ("b", 2): 2,
    }
    assert shard_sizes(rows) == {0: 1, 1: 0, 2: 10}


def test_assigns_each_document_once_and_colocates_duplicates(spark, corpus_dir):
    rows = rows_of(shard_documents(spark, corpus_dir))
    contents = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_rows(corpus_dir, "documents")
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert sorted(shard_sizes(rows)) == list(range(8))
    assignments = {(row["text_crc32"], row["shard"]) for row in rows if row["size"] > 1}
    assert len(assignments) == len(dict(assignments))


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, map(prose, range(30))), 3, length("text"), col("doc_id")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
