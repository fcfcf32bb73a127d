"""Discovers delivered files with Spark's file listing and assigns IDs, without collecting paths into Python."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    explode,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    split,
    transform,
    url_decode,
)

from vacancylake.functions.columns import first_label
from vacancylake.operators.counts import union_all
from vacancylake.operators.sequences import with_rank
from vacancylake.sources.filesystem import FileSystemPath, escape_glob
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import create_small_table

# Matches the names of the part files that Spark writes for JSON Lines or CSV output.
_PART_FILE = r"(^|/)part-\d{5,}-[0-9a-f-]{36}[.-]c\d{3,}\.(json|csv)$"


def list_deliveries(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Return a materialized table with the `file_id`, `file_name`, `source_name` and `format` of each delivery.

    `sources` maps each file, folder or glob to its source name. Paths resolve as in Spark's readers: hidden files
    are skipped, as are subfolders other than `key=value` partitions. A delivery is a single file, possibly empty, or
    all the part files in a Spark output folder. Deliveries are deduplicated and numbered from 1 in the order of
    `sources`, then by name. Raises `FileNotFoundError` if a path matches nothing.
    """
    indexed_sources = [
        (index, path, source) for index, (path, source) in enumerate(sources.items())
    ]
    listings = [
        _list_files_under(
            spark, [row for row in indexed_sources if not _is_glob(row[1])]
        )
    ]
    listings += (
        _list_files(spark, [path]).withColumns(
            {"place": lit(index), "source_name": lit(source)}
        )
        for index, path, source in indexed_sources
        if _is_glob(path)
    )
    deliveries = (
        union_all(listings)
        .groupBy(
            get_delivery_name("path").alias("file_name"),
            detect_format("path").alias("format"),
        )
        .agg(
            F.min("place").alias("place"),
            min_by("source_name", "place").alias("source_name"),
        )
    )
    with ScratchSpace(spark) as scratch:
        ranked = with_rank(
            deliveries, "file_id", ["place", "file_name", "format"], scratch.keep
        )
        return materialize(
            ranked.select("file_id", "file_name", "source_name", "format"), "deliveries"
        )


def get_delivery_name(path: Column | str) -> Column:
    """Derive a file's delivery name from its URI as reported by Spark."""
    return regexp_replace(_decode_uri(path), _PART_FILE, "")


def detect_format(path: str) -> Column:
    """Detect csv, jsonl, json or other from the file extension, ignoring case. Spark's JSON part files are jsonl."""
    lower_path = lower(path)
    is_line_delimited = lower_path.endswith(".jsonl") | col(path).rlike(_PART_FILE)
    return first_label(
        {
            "csv": lower_path.endswith(".csv"),
            "jsonl": is_line_delimited,
            "json": lower_path.endswith(".json"),
        },
        "other",
    )


def _is_glob(path: str) -> bool:
    return escape_glob(path) != path


def _decode_uri(uri: Column | str) -> Column:
    return url_decode(
        replace(regexp_replace(uri, r"^(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the URI of each matching file in a `path` column."""
    try:
        scan = spark.read.format("binaryFile").load(list(paths))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"nothing matches {error.getMessageParameters()['path']}"
            ) from error
        raise
    # Empty files yield no row or `_metadata` in a scan, so build the DataFrame from the file index, inside the JVM.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return (
        DataFrame(java_dataset.toDF(), spark)
        .toDF("path")
        .repartition(spark.sparkContext.defaultParallelism, "path")
    )


def _list_files_under(
    spark: SparkSession, indexed_sources: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """List all non-glob paths in one pass, matching each file to its input paths with a join on its ancestors."""
    qualify_folder = cache(
        lambda folder: FileSystemPath(spark, folder or ".").absolute().removesuffix("/")
    )

    def qualify_path(path: str) -> str:
        folder, separator, name = path.rpartition("/")
        needs_full_resolution = name in ("", ".", "..") or folder.endswith(":/")
        return (
            qualify_folder(path)
            if needs_full_resolution
            else f"{qualify_folder(folder + separator)}/{name}"
        )

    rows = [
        (index, qualify_path(path), source) for index, path, source in indexed_sources
    ]
    roots = create_small_table(
        spark, rows, "place int, root string, source_name string"
    )
    path_segments = col("steps")
    ancestors = transform(
        path_segments,
        lambda _, depth: array_join(F.slice(path_segments, 1, depth + 1), "/"),
    )
    files = _list_files(spark, [path for _, path, _ in indexed_sources]).withColumn(
        "steps", split(_decode_uri("path"), "/")
    )
    # The roots are safe to broadcast, since the caller already holds them in memory.
    return (
        files.select("path", explode(ancestors).alias("root"))
        .join(broadcast(roots), "root")
        .drop("root")
    )
