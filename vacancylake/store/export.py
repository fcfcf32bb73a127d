"""Export stored vacancies as JSON Lines or CSV that the loader can re-ingest."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from vacancylake.schemas import POSTING_COLUMNS, SALARY_COLUMNS, VACANCY_KEY
from vacancylake.sources.filesystem import FileSystemPath
from vacancylake.sources.published import Publication, PublishedTables
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace
from vacancylake.store.nested import nested_vacancies

RECORDS_TABLE = "vacancy_records"

_SOURCE_PARTITION_PREFIX = "source_name="


def to_export_records(tables: StoreTables, role_hints: bool = True) -> DataFrame:
    """Return all vacancies using the loader's field names, with required skills listed by name."""
    required_skills = F.filter("skill_list", lambda link: link["is_required"])
    return nested_vacancies(tables).select(
        *VACANCY_KEY,
        *([col("role_name").alias("role")] if role_hints else []),
        *POSTING_COLUMNS,
        *(f"salary.{name}" for name in SALARY_COLUMNS),
        required_skills["skill_name"].alias("skills"),
    )


def export_records(
    tables: StoreTables,
    output: PublishedTables,
    role_hints: bool = True,
    file_format: str = "json",
) -> Publication:
    """Publish `vacancy_records` partitioned by source, replacing any previous export.

    Without `role_hints`, the loader derives each role from the title alone. `file_format` is json or csv.
    CSV separates skills with semicolons and cannot distinguish an empty string from null.
    """
    records = to_export_records(tables, role_hints)
    if file_format == "csv":
        records = records.withColumn("skills", array_join("skills", ";"))
    change = Replace(records, file_format, partition_by=["source_name"])
    return output.commit(output.prepare(output.current(), {RECORDS_TABLE: change}))


def list_exported_sources(export: Publication) -> dict[str, str]:
    """Map each partition directory of an export to its source. The file loader treats each as one delivery."""
    (root,) = export.paths(RECORDS_TABLE)
    names = sorted(
        name
        for name in FileSystemPath(export.spark, root).names()
        if name.startswith(_SOURCE_PARTITION_PREFIX)
    )
    return {
        f"{root}/{name}": unquote(name.removeprefix(_SOURCE_PARTITION_PREFIX))
        for name in names
    }
