"""Physical layout of a compacted store, using Spark's native bucketing and partitioning.

The four large tables are bucketed and sorted identically by vacancy id, so they join without a shuffle and a
point lookup reads only one bucket. Vacancies are also partitioned by month, and payloads are stored parsed.

Spark tracks bucketing only in its catalog, so each bucketed directory has an external table in the
`vacancylake_files` database, recreated whenever it is missing. The store itself remains a plain directory.
"""

import hashlib
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vacancylake.functions.documents import (
    allow_repeated_keys,
    has_lossy_number,
    parse_object,
)
from vacancylake.functions.times import vacancy_month
from vacancylake.schemas import DERIVED_COLUMNS, STORE_SCHEMAS, VACANCY_ID_COLUMNS
from vacancylake.session import configured
from vacancylake.sources.versioned import Replace

FILES_DATABASE = "vacancylake_files"

# Targets about 1 GB per bucket across all four tables. The upper bound is Spark's bucket limit.
_VACANCIES_PER_BUCKET = 500_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000

_PARTITION_COLUMNS = {"vacancies": ["month_start"]}

# Spark treats the table location as a glob pattern unless this option is disabled.
_GLOB_OPTION = "__globPaths__"

# Searches read the entire payload, so shredding it into typed columns would only add overhead.
_NO_VARIANT_SHREDDING = {"spark.sql.variant.writeShredding.enabled": "false"}


@dataclass(frozen=True, kw_only=True)
class BucketedReplace(Replace):
    """Replace the table's contents with `rows`, bucketed and sorted by `key`."""

    key: str
    buckets: int

    def write(self, path: str) -> None:
        spark = self.rows.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
        # Repartition to match the bucketing, producing one file per bucket and partition.
        writer = (
            self.rows.repartition(self.buckets, self.key)
            .write.format("parquet")
            .option(_GLOB_OPTION, False)
        )
        writer = (
            writer.partitionBy(*self.partition_by)
            .bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        temp_table = _temp_table_name()
        writer.saveAsTable(temp_table, path=path)
        spark.sql(f"DROP TABLE {temp_table}")


def bucket_count(num_vacancies: int) -> int:
    """Return the number of buckets for a store of the given size."""
    return min(
        _MOST_BUCKETS, max(_FEWEST_BUCKETS, num_vacancies // _VACANCIES_PER_BUCKET)
    )


def build_bucketed_replace(
    name: str, df: DataFrame, num_buckets: int
) -> BucketedReplace:
    """Build the change that rewrites one of the four large tables in this layout.

    Payloads are stored in the variant column `payload`. The few with numbers a variant cannot represent losslessly
    are stored in `unparsed_payload` instead, so searches need only these two columns.
    """
    if name == "vacancies":
        df = df.withColumn("month_start", vacancy_month())
    if name == "raw_source_metadata":
        allow_repeated_keys(df.sparkSession)
        raw_json = col("source_payload")
        parsed = when(~has_lossy_number(raw_json), parse_object(raw_json))
        unparsed = when(has_lossy_number(raw_json), raw_json)
        df = df.withColumns({"payload": parsed, "unparsed_payload": unparsed})
    return BucketedReplace(
        df,
        partition_by=_PARTITION_COLUMNS.get(name, ()),
        key=VACANCY_ID_COLUMNS[name],
        buckets=num_buckets,
    )


def bucketed_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that applies the Spark settings required to write `BucketedReplace` changes."""
    return configured(spark, _NO_VARIANT_SHREDDING)


def catalog_name(path: str) -> str:
    """Return the name of the external table for `path`."""
    return f"{FILES_DATABASE}.at_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def register_bucketed_table(
    spark: SparkSession, name: str, path: str, num_buckets: int
) -> str:
    """Register the bucketed table `name` at `path` if needed, and return its catalog name."""
    table = catalog_name(path)
    if spark.catalog.tableExists(table):
        return table
    # Create under a temporary name and rename last, so readers never see the table without its partitions.
    temp_table = _temp_table_name()
    key = VACANCY_ID_COLUMNS[name]
    partition_columns = ", ".join(_PARTITION_COLUMNS.get(name, ()))
    columns = ", ".join(
        [
            STORE_SCHEMAS[name],
            *(" ".join(column) for column in DERIVED_COLUMNS.get(name, {}).items()),
        ]
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
    spark.sql(
        f"CREATE TABLE {temp_table} ({columns}) USING parquet OPTIONS ({_GLOB_OPTION} false)"
        + (f" PARTITIONED BY ({partition_columns})" if partition_columns else "")
        + f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {to_sql_literal(path)}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(temp_table)
    try:
        spark.sql(f"ALTER TABLE {temp_table} RENAME TO {table}")
    except AnalysisException:
        spark.sql(f"DROP TABLE {temp_table}")
        if not spark.catalog.tableExists(table):
            raise
    return table


def to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _temp_table_name() -> str:
    return f"{FILES_DATABASE}.passing_{uuid.uuid4().hex}"
