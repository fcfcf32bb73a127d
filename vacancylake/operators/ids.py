"""Surrogate id generation without a global counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, xxhash64

_NUM_ID_BUCKETS = 4096


def assign_surrogate_ids(
    df: DataFrame, id_column: str, natural_key: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Fill nulls in `id_column` with new ids greater than every `id` in `existing_df`.

    `natural_key` must be unique in `df`. Keys are hashed into buckets, and each bucket numbers its
    keys with its own offset and a stride of the bucket count. Unlike hashed ids, these cannot
    collide. Unlike `monotonically_increasing_id`, they do not depend on row order or
    partitioning, so a retried task assigns the same ids.
    """
    max_id = existing_df.select(greatest(F.max("id"), lit(0))).scalar()
    bucket = pmod(xxhash64(*natural_key), lit(_NUM_ID_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy(bucket, col(id_column).isNull()).orderBy(*natural_key)
    )
    new_id = max_id + (row_number.cast("bigint") - 1) * _NUM_ID_BUCKETS + bucket + 1
    return df.withColumn(id_column, coalesce(id_column, new_id))
