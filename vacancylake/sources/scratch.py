"""Intermediate tables in the cluster's shared checkpoint directory.

Unlike a cache, a materialized table truncates lineage, survives executor loss, and gives downstream
stages column pruning and accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit, pmod
from pyspark.sql.types import StructType

from vacancylake.concurrency import run_concurrently
from vacancylake.session import configured
from vacancylake.sources.filesystem import FileSystemPath, escape_glob


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new scratch directory and read it back. The directory is retained because reads are lazy."""
    return _write_and_read(
        df.sparkSession, df, new_scratch_path(df.sparkSession, label)
    )


def materialize_bucketed(
    spark: SparkSession,
    dfs: Iterable[DataFrame],
    label: str,
    num_buckets: int,
    *keys: str,
) -> DataFrame:
    """Append one or more DataFrames to a bucketed table, so grouping or joining on `keys` needs no shuffle.

    Spark tracks bucketing only in its catalog. The DataFrame retains it after the external table is dropped.
    """
    table = f"scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, label)
    try:
        for df in dfs:
            # Spark treats the table location as a glob pattern unless this option is disabled.
            writer = df.write.option("__globPaths__", False).bucketBy(
                num_buckets, *keys
            )
            writer.saveAsTable(table, "parquet", "append", path=path)
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each write instead of at the next driver GC.

    A job with many materialized steps then only needs enough executor disk space for its largest step.
    """
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._lifetime = FileSystemPath(
            spark, _get_checkpoint_dir(spark)
        ).temporary_folder()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame backed by the written files."""
        return _write_and_read(self._spark, df, f"{self._folder}/{uuid.uuid4().hex}")

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames concurrently using `keep`."""
        writes = {str(index): partial(self.keep, df) for index, df in enumerate(dfs)}
        return list(run_concurrently(self._spark, writes).values())

    def __enter__(self) -> Self:
        self._folder = self._lifetime.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lifetime.__exit__(*exc_info)


class PartitionedScratchTable:
    """A scratch table whose partitions are deleted as they are consumed, freeing space as the output grows.

    Rows are partitioned by `number` modulo `count`. Remaining partitions are deleted when the `with` block exits.
    """

    def __init__(
        self, spark: SparkSession, schema: StructType, number: Column, count: int
    ):
        self._spark = spark
        self._schema = schema
        self._number = number
        self._count = count

    def add(self, df: DataFrame) -> None:
        """Evaluate `df` and append its rows to their partitions."""
        partition_values = lit([folder.rpartition("=")[2] for folder in self._piles])
        partitioned_df = df.withColumn(
            "pile", get(partition_values, pmod(self._number, lit(self._count)))
        )
        partitioned_df.write.parquet(self._folder, "append", "pile")

    def whole(self) -> DataFrame:
        """Return all rows added so far."""
        return self._read(self._folder)

    def use_up(self) -> Iterator[DataFrame]:
        """Yield each partition, deleting it when the next one is requested."""
        for folder, partition_stack in self._piles.items():
            yield self._read(folder)
            partition_stack.close()

    def _read(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            escape_glob(folder), recursiveFileLookup=True
        )

    def __enter__(self) -> Self:
        with ExitStack() as stack:
            checkpoint_dir = FileSystemPath(
                self._spark, _get_checkpoint_dir(self._spark)
            )
            self._folder, self._piles = (
                stack.enter_context(checkpoint_dir.temporary_folder()),
                {},
            )
            for _ in range(self._count):
                partition_stack = stack.enter_context(ExitStack())
                folder = partition_stack.enter_context(
                    FileSystemPath(self._spark, self._folder).temporary_folder("pile=")
                )
                self._piles[folder] = partition_stack
            self._lifetime = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lifetime.__exit__(*exc_info)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vacancylake-"))
    return sc.getCheckpointDir()
