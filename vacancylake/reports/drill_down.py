"""Drill down from mart aggregates to individual vacancies for spot checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vacancylake.functions.times import vacancy_month
from vacancylake.marts.population import (
    get_active_vacancies,
    filter_tables,
    with_salary,
)
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.tables import StoreTables


def get_vacancy_details(
    tables: StoreTables,
    role_code: str,
    skill_slug: str,
    levels: Sequence[str] = (),
    months: Sequence[str] = (),
) -> DataFrame:
    """Return a role's active vacancies, left-joined to the given skill's link, comparable salary and raw payload.

    `months` use YYYY-MM format; empty `levels` or `months` means no filter. An unknown role returns no rows, and
    an unknown skill leaves `has_skill` false on every row. For each month and level, rows with `has_skill` make up
    the monthly trend's count, and all rows make up the denominator of its share.
    """
    month_starts = [datetime.strptime(month, "%Y-%m").date() for month in months or ()]
    tables = filter_tables(tables, [role_code], [skill_slug], month_starts)
    vacancies_df = get_active_vacancies(tables).select(
        "vacancy_id",
        vacancy_month().alias("month_start"),
        *VACANCY_KEY,
        "title",
        "company_name",
        "seniority_level",
        "vacancy_url",
    )
    if levels:
        vacancies_df = vacancies_df.filter(col("seniority_level").isin(*levels))
    skill_links_df = tables.vacancy_skills.select(
        "vacancy_id", "skill_id", "is_required", "match_source"
    )
    payloads_df = tables.raw_source_metadata.select("vacancy_id", "source_payload")
    return (
        with_salary(vacancies_df, tables)
        .join(skill_links_df.hint("merge"), "vacancy_id", "left")
        .join(payloads_df.hint("merge"), "vacancy_id", "left")
        .select(
            *vacancies_df.columns,
            col("skill_id").isNotNull().alias("has_skill"),
            "is_required",
            "match_source",
            "salary_mid",
            "source_payload",
        )
    )
