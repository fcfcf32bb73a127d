"""Denormalize the flat tables into one record per vacancy.

All large joins are on `vacancy_id`, so each table is shuffled once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
)

from vacancylake.functions.numbers import midpoint
from vacancylake.marts.population import (
    get_all_vacancies,
    with_role_names,
    with_skill_names,
)
from vacancylake.sources.tables import StoreTables


def nested_vacancies(tables: StoreTables) -> DataFrame:
    """Return each vacancy with its role, `salary` (null if none), `skill_list` sorted by slug and `parser_version`."""
    skill_struct = struct("skill_slug", "skill_name", "is_required", "match_source")
    skill_lists = (
        with_skill_names(tables.vacancy_skills, tables)
        .groupBy("vacancy_id")
        .agg(sort_array(collect_list(skill_struct)).alias("skill_list"))
    )
    return _assemble(tables, skill_lists).withColumn(
        "skill_list", coalesce("skill_list", array())
    )


def counted_vacancies(tables: StoreTables) -> DataFrame:
    """Like `nested_vacancies`, but with `link_count` and `required_count` instead of the more expensive list."""
    counts = tables.vacancy_skills.groupBy("vacancy_id").agg(
        count("*").alias("link_count"), count_if("is_required").alias("required_count")
    )
    return _assemble(tables, counts).fillna(0, ["link_count", "required_count"])


def _assemble(tables: StoreTables, skill_aggregates: DataFrame) -> DataFrame:
    salary_struct = struct(
        "salary_from",
        "salary_to",
        midpoint().alias("salary_mid"),
        "currency_code",
        "gross_type",
        "salary_period",
    )
    salaries = tables.salary_info.select("vacancy_id", salary_struct.alias("salary"))
    vacancies = get_all_vacancies(tables)
    for details in (
        salaries,
        skill_aggregates,
        tables.raw_source_metadata.select("vacancy_id", "parser_version"),
    ):
        vacancies = vacancies.join(details.hint("merge"), "vacancy_id", "left")
    return with_role_names(vacancies, tables)
