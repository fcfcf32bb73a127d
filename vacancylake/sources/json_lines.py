"""Splittable reader for JSON Lines files of any size that preserves line numbers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    rtrim,
    when,
)

from vacancylake.sources.filesystem import escape_glob
from vacancylake.sources.formats import to_feed_records
from vacancylake.sources.scratch import materialize, new_scratch_path

SPLIT_KEY = ["path", "split"]


def with_split_metadata(scan: DataFrame) -> DataFrame:
    """Return each `line` of a text scan with its file `path`, `split` offset and a `serial` consecutive per split."""
    return scan.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def cumulative_split_sum(count: Column | str) -> Column:
    """Return the running total of `count` within each delivery (`file_name`). Expects one row per split."""
    return F.sum(count).over(
        Window.partitionBy("file_name").orderBy(length("path"), *SPLIT_KEY)
    )


def lines_to_records(
    lines: DataFrame, file_name: Column, listing: DataFrame
) -> DataFrame:
    """Convert non-blank lines from `with_split_metadata` to records, numbered by line and joined to `listing`.

    `file_name` derives the delivery name from `path`. Line numbers continue across splits. Delivery metadata is
    joined per split, so that a large delivery does not skew the join onto a single key.
    """
    lines = materialize(
        lines.withColumn("payload", rtrim("line", lit("\r"))).drop("line"), "lines"
    )
    splits = (
        lines.groupBy(*SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("file_name", file_name)
        .withColumn("shift", cumulative_split_sum("lines") - col("last_serial"))
        .join(listing, "file_name")
    )
    return (
        lines.filter(col("payload").rlike(r"\S"))
        .join(materialize(splits, "splits"), SPLIT_KEY)
        .select(
            *listing.columns,
            (col("serial") + col("shift")).alias("record_no"),
            "payload"
        )
    )


def unpack_lines(bulk_files: DataFrame) -> DataFrame:
    """Return the records of a `bulk_files` table in the same schema as `read_files`.

    Each delivery is written to a new scratch folder as ordered text files, using as many tasks as its
    size requires, and then read back.
    """
    spark = bulk_files.sparkSession
    scratch_dir = new_scratch_path(spark, "deliveries")
    text = col("piece_text")
    # Strip the trailing newline, since the text writer appends one to every row.
    lines = when(text.endswith("\n"), left(text, length(text) - 1)).otherwise(text)
    sort_columns = ["file_id", "piece_id"]
    sorted_pieces = (
        bulk_files.filter(text != "")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    sorted_pieces.select("file_id", lines).write.partitionBy("file_id").text(
        scratch_dir
    )

    listing = bulk_files.select("file_id", "source_name", "collected_at").distinct()
    listing = listing.withColumns(
        {
            "file_name": col("file_id").cast("string"),
            "problem": lit(None).cast("string"),
        }
    )
    scan = spark.read.text(
        escape_glob(scratch_dir), lineSep="\n", recursiveFileLookup=True
    )
    records = lines_to_records(
        with_split_metadata(scan),
        regexp_extract("path", r"/file_id=(-?\d+)/[^/]*$", 1),
        listing,
    )
    # Add a placeholder row per delivery, so that empty deliveries are still reported.
    return to_feed_records(records.unionByName(listing, allowMissingColumns=True))
