"""Unions and row counts across multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    return union_all(
        df.select(lit(name).alias(name_column), count("*").alias(count_column))
        for name, df in dfs.items()
    )
