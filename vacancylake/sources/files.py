"""Reads records from caller-supplied file paths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_validate_utf8

from vacancylake.operators.counts import union_all
from vacancylake.sources.csv_files import CsvFiles
from vacancylake.sources.formats import to_feed_records, parse_file_records
from vacancylake.sources.json_lines import lines_to_records, with_split_metadata
from vacancylake.sources.listing import (
    get_delivery_name,
    detect_format,
    list_deliveries,
)
from vacancylake.sources.tables import repartition_evenly


def read_files(
    spark: SparkSession,
    sources: Mapping[str, str],
    collected_at: Column,
    json_lines: bool = False,
) -> DataFrame:
    """Read files, folders or globs, each mapped to a source name, into the schema of `parse_file_records`.

    `list_deliveries` assigns delivery IDs, and the file extension sets the format: `.json`, `.csv` or `.jsonl`.
    The part files in a Spark output folder, such as an export, form a single delivery. With `json_lines`, every
    file is read as JSON Lines. JSON Lines and CSV are read in parallel splits, with LF as the only line separator.
    """

    def scan_files(file_format: str, reader_format: str) -> DataFrame:
        # Filters on `_metadata` are pushed down to the file listing, so other files are never opened.
        detected_format = (
            lit("jsonl") if json_lines else detect_format("_metadata.file_name")
        )
        return spark.read.load(list(sources), reader_format, lineSep="\n").filter(
            detected_format == file_format
        )

    def filter_listing(*file_formats: str) -> DataFrame:
        return listing.filter(col("format").isin(*file_formats)).drop("format")

    listing = list_deliveries(spark, sources).withColumn("collected_at", collected_at)
    if json_lines:
        listing = listing.withColumn("format", lit("jsonl"))
    present_formats = {
        file_format for (file_format,) in listing.select("format").distinct().collect()
    }

    record_dfs = [
        parse_file_records(
            _with_file_text(
                scan_files("json", "binaryFile"), filter_listing("json", "other")
            )
        )
    ]
    if "jsonl" in present_formats:
        deliveries = filter_listing("jsonl").withColumn(
            "problem", lit(None).cast("string")
        )
        records = lines_to_records(
            with_split_metadata(scan_files("jsonl", "text")),
            get_delivery_name("path"),
            deliveries,
        )
        record_dfs.append(
            repartition_evenly(_with_delivery_placeholders(records, deliveries))
        )
    if "csv" in present_formats:
        csv_files = CsvFiles(with_split_metadata(scan_files("csv", "text")))
        unreadable = csv_files.unreadable().withColumn("problem", lit("unreadable"))
        deliveries = filter_listing("csv").join(unreadable, "file_name", "left")
        record_dfs.append(
            _with_delivery_placeholders(csv_files.records(deliveries), deliveries)
        )
    return union_all(record_dfs)


def _with_delivery_placeholders(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a placeholder row per delivery, so that empty and unreadable deliveries are still reported."""
    return to_feed_records(records.unionByName(deliveries, allowMissingColumns=True))


def _with_file_text(binary_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add each file's `text` to `listing`: an empty string for empty or skipped files, null for invalid UTF-8."""
    text = try_validate_utf8(col("content").cast("string"))
    file_texts = binary_files.select(
        get_delivery_name("_metadata.file_path").alias("file_name"), text.alias("text")
    )
    skipped_files = listing.join(
        file_texts.select("file_name"), "file_name", "left_anti"
    ).withColumn("text", lit(""))
    return file_texts.join(listing, "file_name").unionByName(skipped_files)
