"""Look up stored vacancies by key. Cost depends more on the number of keys than on the size of the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vacancylake.operators.lookups import filter_by_keys
from vacancylake.schemas import VACANCY_ID_COLUMNS, VACANCY_KEY
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables
from vacancylake.store.nested import counted_vacancies


def look_up_stored_states(tables: StoreTables, keys: DataFrame) -> DataFrame:
    """Join `keys`, a materialized table of distinct vacancy keys, to their stored state (null for new vacancies)."""
    vacancies = tables.vacancies.select(
        "id", *VACANCY_KEY, "role_id", "seniority_level", "is_active", "collected_at"
    )
    matched_df = materialize(
        filter_by_keys(vacancies, keys.select(*VACANCY_KEY)), "found-vacancies"
    )
    ids = matched_df.select(col("id").alias("vacancy_id"))
    child_tables = {
        name: filter_by_keys(tables[name], ids)
        for name in VACANCY_ID_COLUMNS.keys() - {"vacancies"}
    }
    states = counted_vacancies(
        tables.replacing(vacancies=matched_df, **child_tables)
    ).select(
        *VACANCY_KEY,
        "vacancy_id",
        "role_code",
        "seniority_level",
        "is_active",
        "collected_at",
        "salary.salary_mid",
        "link_count",
        "parser_version",
    )
    return keys.join(states, VACANCY_KEY, "left")
