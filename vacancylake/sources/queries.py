"""Queries over the delivered files archived in a data folder's `source_files` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    from_json,
    json_object_keys,
    size,
    zeroifnull,
)

from vacancylake.functions.columns import with_pushdown_barrier, first_label
from vacancylake.functions.documents import allow_repeated_keys, starts_with_bracket
from vacancylake.records.fields import cleaned_field, raw_field, with_fields
from vacancylake.sources import formats
from vacancylake.sources.inbox import unpack_source_files
from vacancylake.sources.tables import read_table


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records, numbered in file order. A file with an unsupported layout yields one `refused` row."""
    allow_repeated_keys(spark)
    files = unpack_source_files(
        read_table(spark, data_dir, "source_files").filter(formats.has_suffix("json"))
    )
    layout = first_label(
        {
            "refused": col("payloads").isNull(),
            "array": starts_with_bracket(col("text"), "["),
        },
        "envelope",
    )
    parsed = (
        files.withColumn(
            "payloads", with_pushdown_barrier(formats.parse_json_records(col("text")))
        )
        .withColumn("layout", layout)
        .filter(col("payloads").isNull() | (size("payloads") > 0))
    )
    return with_fields(
        formats.explode_payloads(parsed), ["source_vacancy_id", "title"]
    ).select(
        "file_id",
        zeroifnull("record_no").alias("record_no"),
        "layout",
        array_size(json_object_keys("payload")).cast("bigint").alias("key_count"),
        raw_field("source_vacancy_id").alias("source_vacancy_id"),
        cleaned_field("title").alias("title"),
        "payload",
    )


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty CSV cell, with its text and the column name from its file's header."""
    files = unpack_source_files(
        read_table(spark, data_dir, "source_files").filter(formats.has_suffix("csv"))
    )
    records = formats.explode_payloads(
        files.withColumn("payloads", formats.csv_records(col("text")))
    )
    cells = explode(from_json("payload", "map<string,string>")).alias(
        "column_name", "cell_text"
    )
    return records.select("file_id", "record_no", cells).filter(col("cell_text") != "")
