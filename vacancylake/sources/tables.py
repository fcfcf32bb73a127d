"""Read Parquet tables with their declared schemas."""

from collections.abc import Callable, Iterable, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylake.schemas import DERIVED_COLUMNS, SCHEMAS

_SUFFICIENT_SPLITS_PER_CORE = 4


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source records to load, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, data_dir, "source_records"))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it needs no Python worker and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive text processing. Its first column must be a row key.

    A row group is read by a single task regardless of file splits, so a scan of a few files can leave
    most cores idle. A scan with at least one file or several splits per core is returned unchanged,
    so large inputs are never shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    uses_all_cores = (
        splits >= cores * _SUFFICIENT_SPLITS_PER_CORE
        or min(splits, len(df.inputFiles())) >= cores
    )
    return df if uses_all_cores else df.repartition(cores, df.columns[0])


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly across all cores, regardless of file layout. Its first column must be a row key.

    Filtering a sorted table leaves the rows skewed into a few splits, however many the table has. The partition
    count is a multiple of the core count to avoid idle cores in the last wave of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        max(1, len(df.inputFiles()) // cores), _SUFFICIENT_SPLITS_PER_CORE
    )
    return df.repartition(cores * tasks_per_core, df.columns[0])


class StoreTables:
    """The six tables of a store snapshot, opened lazily on first access.

    `reader` maps a table name to a DataFrame, so any source works: pass `spark.table`
    for a catalog, or a function that reads through JDBC.
    """

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Return the tables stored as `<name>.parquet` under `data_dir`."""
        return cls(lambda name: read_table(spark, data_dir, name))

    def replacing(self, **tables: DataFrame) -> "StoreTables":
        """Return a copy with the given tables overridden."""
        return StoreTables(
            lambda name: tables[name] if name in tables else self.with_derived(name)
        )

    def with_derived(self, name: str) -> DataFrame:
        """Return a table including any `DERIVED_COLUMNS` present in its source."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_derived(name)
        derived_columns = [
            column for column in DERIVED_COLUMNS.get(name, ()) if column in df.columns
        ]
        return df.drop(*derived_columns) if derived_columns else df

    @property
    def job_roles(self) -> DataFrame:
        return self["job_roles"]

    @property
    def skills(self) -> DataFrame:
        return self["skills"]

    @property
    def vacancies(self) -> DataFrame:
        return self["vacancies"]

    @property
    def salary_info(self) -> DataFrame:
        return self["salary_info"]

    @property
    def vacancy_skills(self) -> DataFrame:
        return self["vacancy_skills"]

    @property
    def raw_source_metadata(self) -> DataFrame:
        return self["raw_source_metadata"]
