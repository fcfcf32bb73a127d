"""Test the lookup join and binary search helpers shared by the operators."""

from bisect import bisect_right

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from vacancylake.llm.corpus import count_up_to
from vacancylake.llm.joins import look_up
from vacancylake.sources.tables import create_small_table


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10m", True), ("-1", False)])
def test_broadcast_and_shuffle_lookups_match_and_avoid_skew(
    spark, like_a_cluster, configure, threshold, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(9000).withColumn(
        "key", when(col("id") > 1, "hot").when(col("id") == 1, "absent")
    )
    lookup_df = create_small_table(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, value int"
    )
    joined_df = look_up(df, col("key"), lookup_df, "entry")
    assert joined_df.columns == ["id", "key", "entry"]
    assert dict(joined_df.groupBy("entry.value").count().collect()) == {
        1: 8998,
        2: 1,
        None: 1,
    }
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert (
        is_broadcast
        or max(
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_count_up_to_matches_bisect_right(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(18)
        for value in range(-1, 2 * size + 1)
    ]
    df = create_small_table(
        spark, [*cases, (None, 1), ([1], None)], "sorted array<int>, value int"
    )
    actual = [
        row[0] for row in df.select(count_up_to(col("sorted"), col("value"))).collect()
    ]
    assert actual == [*(bisect_right(*case) for case in cases), 0, 0]
