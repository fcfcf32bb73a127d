"""Audits of the unique key and foreign key constraints that Parquet cannot enforce.

Counts are pre-aggregated before the shuffle, so even a heavily skewed key shuffles only one row per task.
Only the violating values are written, and violation counts are computed from that small table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, to_json

from vacancylake.operators.counts import union_all
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import VersionedTables

# Maps (table name, key or column name) to the values to audit.
AuditTargets = Mapping[tuple[str, str], DataFrame]


def audit_keys(
    tables: StoreTables, staged: DataFrame, output: VersionedTables
) -> DataFrame:
    """Write duplicate key values to `repeated_keys` and return one summary row per key."""
    targets = {
        ("job_roles", "id"): tables.job_roles.select("id"),
        ("job_roles", "role_code"): tables.job_roles.select("role_code"),
        ("job_roles", "role_name"): tables.job_roles.select("role_name"),
        ("skills", "id"): tables.skills.select("id"),
        ("skills", "skill_slug"): tables.skills.select("skill_slug"),
        ("vacancies", "id"): tables.vacancies.select("id"),
        ("vacancies", "vacancy_key"): tables.vacancies.select(*VACANCY_KEY),
        ("salary_info", "vacancy_id"): tables.salary_info.select("vacancy_id"),
        ("vacancy_skills", "link"): tables.vacancy_skills.select(
            "vacancy_id", "skill_id"
        ),
        ("raw_source_metadata", "id"): tables.raw_source_metadata.select("id"),
        ("raw_source_metadata", "vacancy_id"): tables.raw_source_metadata.select(
            "vacancy_id"
        ),
        ("staged_vacancies", "entry_id"): staged.select("entry_id"),
        ("staged_vacancies", "vacancy_key"): staged.select(*VACANCY_KEY),
        ("staged_vacancies", "link"): staged.select(
            *VACANCY_KEY, _explode_skill_slugs()
        ),
    }
    label_cols = ["table_name", "key_name"]
    duplicates = union_all(
        _count_occurrences(df)
        .filter(col("occurrences") > 1)
        .select(
            *_literal_columns(label_cols, labels),
            to_json(struct(*df.columns)).alias("key_value"),
            "occurrences"
        )
        for labels, df in targets.items()
    )
    violations = output.publish({"repeated_keys": duplicates}).read("repeated_keys")
    return _summarize_audit(
        targets,
        label_cols,
        violations,
        repeated_keys=lit(1),
        surplus_rows=col("occurrences") - 1,
    )


def audit_foreign_keys(
    tables: StoreTables, staged: DataFrame, output: VersionedTables
) -> DataFrame:
    """Write orphaned foreign key values to `missing_values` and return one summary row per column."""
    vacancy_ids = tables.vacancies.select("id")
    # Maps each foreign key to its child table and the parent key values it must match.
    foreign_keys = {
        ("vacancies", "role_id"): (tables.vacancies, tables.job_roles.select("id")),
        ("vacancy_skills", "skill_id"): (
            tables.vacancy_skills,
            tables.skills.select("id"),
        ),
        ("salary_info", "vacancy_id"): (tables.salary_info, vacancy_ids),
        ("vacancy_skills", "vacancy_id"): (tables.vacancy_skills, vacancy_ids),
        ("raw_source_metadata", "vacancy_id"): (
            tables.raw_source_metadata,
            vacancy_ids,
        ),
        ("staged_vacancies", "role_code"): (
            staged,
            tables.job_roles.select("role_code"),
        ),
        ("staged_vacancies", "skill_slug"): (
            staged.select(_explode_skill_slugs()),
            tables.skills.select("skill_slug"),
        ),
    }
    label_cols = ["table_name", "column_name"]
    child_keys = {
        labels: child.select(col(labels[1]).alias("value"))
        for labels, (child, _) in foreign_keys.items()
    }
    orphans = union_all(
        _count_occurrences(child_keys[labels])
        .join(parent_keys.toDF("value"), "value", "left_anti")
        .select(
            *_literal_columns(label_cols, labels),
            col("value").cast("string").alias("missing_value"),
            "occurrences"
        )
        for labels, (_, parent_keys) in foreign_keys.items()
    )
    violations = output.publish({"missing_values": orphans}).read("missing_values")
    return _summarize_audit(
        child_keys,
        label_cols,
        violations,
        orphan_rows=col("occurrences"),
        missing_values=lit(1),
    )


def _explode_skill_slugs() -> Column:
    return explode("skill_list.skill_slug").alias("skill_slug")


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.dropna().groupBy(*df.columns).agg(count("*").alias("occurrences"))


def _literal_columns(names: list[str], values: tuple[str, str]) -> list[Column]:
    return [lit(value).alias(name) for name, value in zip(names, values, strict=True)]


def _summarize_audit(
    targets: AuditTargets,
    label_cols: list[str],
    violations: DataFrame,
    **metrics: Column
) -> DataFrame:
    checked_counts = union_all(
        df.dropna().select(
            *_literal_columns(label_cols, labels), count("*").alias("checked_rows")
        )
        for labels, df in targets.items()
    )
    violation_counts = violations.groupBy(*label_cols).agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )
    return checked_counts.join(violation_counts, label_cols, "left").fillna(0)
