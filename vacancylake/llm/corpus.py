"""Corpus table reader and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from vacancylake.functions.columns import let
from vacancylake.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def row_digest(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, to distinguish rows even when their ids are null or duplicated."""
    columns = (col(f"`{name.replace('`', '``')}`") for name in df.columns)
    return xxhash64(*(coalesce(column.cast("string"), lit("\0")) for column in columns))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def count_up_to(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array using binary search. Return 0 if either is null."""
    max_exponent = floor(log2(greatest(size(sorted_array), lit(1)) + 0.5)).cast("int")
    exponents = sequence(max_exponent, lit(0), lit(-1))

    def binary_search(target: Column) -> Column:
        def advance(count: Column, exponent: Column) -> Column:
            next_index = count + call_function("shiftleft", lit(1), exponent)
            return when(
                try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(count)

        return aggregate(exponents, lit(0), advance)

    return let(value, binary_search)
