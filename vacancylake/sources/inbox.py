"""Landing folders that support batch and streaming reads."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    struct,
    substring_index,
    try_validate_utf8,
    when,
    xxhash64,
)

from vacancylake.functions.documents import MICROSECOND_TIMESTAMP_FORMAT
from vacancylake.schemas import INPUT_SCHEMAS
from vacancylake.sources.filesystem import FileSystemPath, escape_glob
from vacancylake.sources.scratch import new_scratch_path

# Maximum number of new files per micro-batch. The rest are deferred to the next one; results are unaffected.
FILES_PER_INCREMENT = 10_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECEIPT_SCHEMA = (
    "file_id bigint, file_name string, source_name string, collected_at timestamp"
)
_FEED_SCHEMA = f"{INPUT_SCHEMAS['source_records']}, delivery struct<first_record_id bigint, size bigint>"


@dataclass(frozen=True)
class Inbox:
    """A landing folder of delivered files and their sidecar metadata (receipts).

        <folder>/receipts/*       JSON Lines of file_id, file_name, source_name and collected_at
        <folder>/files/<file_id>  the file, with any extension; its receipt must be written first

    Spark's file sources skip zero-byte files, so an empty delivery is written as a single newline.
    """

    spark: SparkSession
    folder: str

    def deliver(self, files: DataFrame) -> None:
        """Write each row of a `source_files` table as a file, from the executors.

        Each file write is atomic and idempotent: a retried task writes the same bytes under the same name.
        """
        receipt_writer = files.drop("file_text").write.mode("append")
        receipt_writer.json(
            f"{self.folder}/receipts", timestampFormat=MICROSECOND_TIMESTAMP_FORMAT
        )
        # Arrow expects the s3 scheme rather than Hadoop's s3a or s3n.
        uri = re.sub("^s3[an]:", "s3:", self._made("files").uri())

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            for batch in batches:
                for row in batch.to_pylist():
                    temp_path = f"{root}/.{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(row["content"])
                    filesystem.move(temp_path, f"{root}/{row['name']}")
                yield batch.select(["name"])

        name = concat("file_id", regexp_extract("file_name", r"\.\p{Alnum}{1,8}\z", 0))
        content = (
            when(col("file_text") != "", col("file_text"))
            .otherwise("\n")
            .cast("binary")
        )
        output_files = files.select(name.alias("name"), content.alias("content"))
        output_files.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        """Read all files as `file_id`, `file_name`, `source_name`, `collected_at` and `text`."""
        return self.describe(
            self.spark.read.format("binaryFile").load(
                escape_glob(self._made("files").absolute())
            )
        )

    def watch(self, max_files: int | None = FILES_PER_INCREMENT) -> DataFrame:
        """Return a stream of newly arrived files. Pass each micro-batch to `describe`.

        By default Spark lists each new file in its own task, and the per-task driver overhead far exceeds the
        useful result. This method therefore caps listing parallelism at the core count for the rest of the session.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        self.spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(num_cores, int(self.spark.conf.get(_LISTING_PARALLELISM_KEY))),
        )
        return _read_stream(
            self.spark,
            self._made("files").absolute(),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            max_files,
        )

    def describe(self, binary_files: DataFrame) -> DataFrame:
        """Join files to their receipts. `source_name` is empty without a receipt; `text` is null for invalid UTF-8."""
        receipts = self.spark.read.json(
            escape_glob(self._made("receipts").absolute()), _RECEIPT_SCHEMA
        ).distinct()
        basename = substring_index("path", "/", -1)
        file_id = coalesce(
            substring_index(basename, ".", 1).try_cast("bigint"), xxhash64("path")
        )
        # Avoid a broadcast join, which would collect all accumulated receipts on the driver for every micro-batch.
        return (
            binary_files.withColumn("file_id", file_id)
            .join(receipts.hint("shuffle_hash"), "file_id", "left")
            .select(
                "file_id",
                coalesce("file_name", basename).alias("file_name"),
                coalesce("source_name", lit("")).alias("source_name"),
                coalesce("collected_at", "modificationTime").alias("collected_at"),
                try_validate_utf8(col("content").cast("string")).alias("text"),
            )
        )

    def _made(self, subfolder: str) -> FileSystemPath:
        path = FileSystemPath(self.spark, f"{self.folder}/{subfolder}")
        path.make_folder()
        return path


def unpack_source_files(source_files: DataFrame) -> DataFrame:
    """Write a `source_files` table as files in a new scratch folder and read them back."""
    inbox = Inbox(
        source_files.sparkSession, new_scratch_path(source_files.sparkSession, "inbox")
    )
    inbox.deliver(source_files)
    return inbox.read()


def append_to_feed(records: DataFrame, folder: str) -> None:
    """Append a contiguous range of `source_records` to a feed folder, in any number of files and in any order.

    Each record is tagged with a `delivery` struct holding the first ID and the size of the range, so that an
    order-dependent stream can detect when the range is complete.
    """
    first_record_id, record_count = records.select(
        F.min("record_id"), count("*")
    ).first()
    delivery = struct(
        lit(first_record_id).cast("bigint").alias("first_record_id"),
        lit(record_count).cast("bigint").alias("size"),
    )
    records.withColumn("delivery", delivery).write.mode("append").parquet(folder)


def read_feed_stream(
    spark: SparkSession, folder: str, max_files: int | None = FILES_PER_INCREMENT
) -> DataFrame:
    """Stream `source_records` from the Parquet files arriving in a folder. `delivery` is null for untagged records."""
    return _read_stream(spark, folder, "parquet", _FEED_SCHEMA, max_files)


def _read_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    max_files: int | None,
) -> DataFrame:
    # By default Spark ignores files last modified more than a week before the newest one.
    options = {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    return spark.readStream.load(escape_glob(folder), file_format, schema, **options)
