"""A many-to-one lookup join that handles skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, struct

from vacancylake.llm.corpus import unused_column_name, row_digest

_ROW_OVERHEAD = 64
_SLICES_PER_PARTITION = 4


def look_up(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `lookup_df` on `key`, adding its other columns as the struct `output_col` (null if unmatched).

    `lookup_df` must have a unique `key` column, and the join is null-safe. It is read more than once,
    so pass a materialized table. It is broadcast if its estimated size is within the session's
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise the join key is salted, and each lookup row
    is replicated once per salt value that occurs for its key.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    key_col = unused_column_name(df, f"{output_col}_key")
    salt_col = unused_column_name(df, f"{output_col}_salt")
    null_safe_key = struct(key.alias("key"))
    entries = lookup_df.select(
        struct("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(output_col),
    )

    estimated_bytes = (
        lookup_df.agg(
            F.sum(octet_length(struct("*").cast("string")) + _ROW_OVERHEAD)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= conf.autoBroadcastJoinThreshold():
        return (
            df.withColumn(key_col, null_safe_key)
            .join(broadcast(entries), key_col, "left")
            .drop(key_col)
        )

    num_salts = _SLICES_PER_PARTITION * conf.numShufflePartitions()
    salted = df.withColumns(
        {key_col: null_safe_key, salt_col: pmod(row_digest(df), lit(num_salts))}
    )
    replicated = salted.select(key_col, salt_col).distinct().join(entries, key_col)
    return salted.join(replicated, [key_col, salt_col], "left").drop(key_col, salt_col)
