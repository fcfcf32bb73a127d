"""Joins between a large table and a much smaller one that minimize shuffling of the large side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

# Applies to the size of the dimension's Parquet columns, which are a few times larger in memory.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

_NUM_SALT_BUCKETS = 64


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    row_id: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join `facts` to `dimension` on `join_key`, without relying on automatic broadcast joins.

    The dimension is broadcast if its size is known to be within `broadcast_limit`. Otherwise it is
    replicated once per salt bucket, and the facts are salted by `row_id`.
    """
    if (
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_limit
    ):
        return facts.join(broadcast(dimension), join_key)
    salted_facts = facts.withColumn(
        "salt", pmod(F.hash(row_id), lit(_NUM_SALT_BUCKETS))
    )
    replicated_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_dimension, [join_key, "salt"]).drop("salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large `df` to `keys_df`, which must be a projection of a materialized table.

    A small key set is broadcast. For a larger one, Spark builds a runtime Bloom filter and applies it in the scan of `df`,
    so few non-matching rows are shuffled. See `session.SETTINGS` for the size thresholds.
    """
    # Always true: Spark only builds a runtime Bloom filter from a join side that has its own comparison predicate.
    filtered_keys = keys_df.filter(F.hash(*keys_df.columns) >= -(2**31))
    return df.join(filtered_keys, keys_df.columns, "left_semi")
