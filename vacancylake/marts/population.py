"""Base vacancy, salary and skill link datasets shared by the analyses.

Facts are joined and aggregated by id, and names are joined last, onto the small result. A dimension
is broadcast only if its measured size is small.
Vacancies, salaries and links all grow with the data, so they use sort-merge joins on `vacancy_id`.
That join key is never skewed, and each table is shuffled once, or not at all from a compacted store.
A merge hint is required because ids compress so well that Spark would otherwise broadcast millions of links.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lower

from vacancylake.functions.columns import any_of
from vacancylake.functions.numbers import midpoint
from vacancylake.functions.times import is_in_month
from vacancylake.operators.lookups import join_dimension
from vacancylake.sources.tables import StoreTables

COHORT_KEYS = ["role_id", "seniority_level"]
COHORT_SKILL_KEYS = [*COHORT_KEYS, "skill_id"]

COHORT_NAME_COLUMNS = ["role_code", "role_name", "seniority_level"]
SKILL_NAME_COLUMNS = ["skill_slug", "skill_name"]
COHORT_SKILL_CODE_COLUMNS = ["role_code", "seniority_level", "skill_slug"]


def get_all_vacancies(tables: StoreTables) -> DataFrame:
    """Return all vacancies, with `id` renamed to `vacancy_id`."""
    return tables.vacancies.withColumnRenamed("id", "vacancy_id")


def get_active_vacancies(tables: StoreTables) -> DataFrame:
    """Return active vacancies, with `id` renamed to `vacancy_id`."""
    return get_all_vacancies(tables).filter(
        col("is_active") & col("vacancy_id").isNotNull()
    )


def filter_tables(
    tables: StoreTables,
    role_code: Sequence[str] = (),
    skill_slug: Sequence[str] = (),
    month_start: Sequence[date] = (),
) -> StoreTables:
    """Filter vacancies by role and month, and skill links by skill.

    Codes are unique, so each broadcast table has at most one row per requested code.
    """
    vacancies = tables.with_derived("vacancies")
    links = tables.vacancy_skills
    if month_start:
        vacancies = vacancies.filter(any_of(map(is_in_month, month_start)))
        if "month_start" in vacancies.columns:
            vacancies = vacancies.filter(col("month_start").isin(*month_start))
    if role_code:
        role_ids = tables.job_roles.filter(col("role_code").isin(*role_code)).select(
            col("id").alias("role_id")
        )
        vacancies = vacancies.join(broadcast(role_ids), "role_id", "left_semi")
    if skill_slug:
        skill_ids = tables.skills.filter(col("skill_slug").isin(*skill_slug)).select(
            col("id").alias("skill_id")
        )
        links = links.join(broadcast(skill_ids), "skill_id", "left_semi")
    return tables.replacing(vacancies=vacancies, vacancy_skills=links)


def is_comparable_salary(currency_code: Column, salary_period: Column) -> Column:
    """Check whether a salary is in RUB per month. Gross and net are pooled, and no conversion is applied."""
    return (currency_code == "RUB") & (salary_period == "month")


def get_comparable_salaries(tables: StoreTables) -> DataFrame:
    """Return the midpoints of comparable salaries as `salary_mid` and as integer `cents`."""
    return (
        tables.salary_info.filter(
            is_comparable_salary(col("currency_code"), col("salary_period"))
        )
        .filter(col("salary_from").isNotNull() | col("salary_to").isNotNull())
        .select("vacancy_id", midpoint().alias("salary_mid"))
        .withColumn("cents", (col("salary_mid") * 100).cast("bigint"))
    )


def get_active_vacancies_with_salary(tables: StoreTables) -> DataFrame:
    """Return active vacancies that have a comparable salary."""
    return get_active_vacancies(tables).join(
        get_comparable_salaries(tables).hint("merge"), "vacancy_id"
    )


def with_salary(vacancies: DataFrame, tables: StoreTables) -> DataFrame:
    """Add `salary_mid` and `cents`, which are null without a comparable salary."""
    return vacancies.join(
        get_comparable_salaries(tables).hint("merge"), "vacancy_id", "left"
    )


def join_skill_links(vacancies: DataFrame, tables: StoreTables) -> DataFrame:
    """Return one row per vacancy and linked skill. Links are unique, so a skill's row count is its vacancy count."""
    links = tables.vacancy_skills.select("vacancy_id", "skill_id", "is_required")
    return vacancies.join(links.hint("merge"), "vacancy_id")


def with_role_names(df: DataFrame, tables: StoreTables) -> DataFrame:
    """Add `role_code` and `role_name` by joining on `role_id`."""
    return _join_dimension_names(
        df,
        tables.job_roles.select(col("id").alias("role_id"), "role_code", "role_name"),
        "role_id",
    )


def with_skill_names(df: DataFrame, tables: StoreTables) -> DataFrame:
    """Add `skill_slug` and `skill_name` by joining on `skill_id`, including inactive skills."""
    return _join_dimension_names(
        df,
        tables.skills.select(col("id").alias("skill_id"), *SKILL_NAME_COLUMNS),
        "skill_id",
    )


def with_role_and_skill_names(df: DataFrame, tables: StoreTables) -> DataFrame:
    """Add the codes and names of both the role and the skill."""
    return with_skill_names(with_role_names(df, tables), tables)


def employer() -> Column:
    """Return the lowercased company name as `employer`."""
    return lower("company_name").alias("employer")


def _join_dimension_names(
    df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Join dimension names, using `join_dimension` for vacancy-level data, which is large and skewed by role and skill."""
    return (
        join_dimension(df, dimension, join_key, "vacancy_id")
        if "vacancy_id" in df.columns
        else df.join(dimension, join_key)
    )
