"""Compaction, the only job that rewrites tables. It drops superseded rows without changing any values."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from vacancylake.functions.documents import json_contains
from vacancylake.functions.times import vacancy_month
from vacancylake.marts.population import is_comparable_salary
from vacancylake.quality.payloads import get_parsed_payloads
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace, Snapshot, VersionedTables
from vacancylake.store.memory import APPLIED_RECORDS_TABLE, VacancyStateTable
from vacancylake.store.nested import counted_vacancies
from vacancylake.store.state import RECENT_SCHEMAS, StoreState
from vacancylake.store.store import Store


def compact(store: Store, num_buckets: int | None = None) -> StoreState:
    """Rewrite the store in one commit, keeping only current rows in the layout described in `layout`.

    Log tables are compacted too. Earlier versions remain readable until `Store.free_space` is called.
    """
    base = store.current()
    draft = store.prepare_rewrite(base, base.as_tables(), num_buckets)
    log_tables = base.tables.keys() - STORE_SCHEMAS.keys() - RECENT_SCHEMAS.keys()
    return store.commit(
        store.prepare(
            draft, _build_compaction_changes(base, log_tables, [APPLIED_RECORDS_TABLE])
        )
    )


def compact_folders(
    tables: VersionedTables, memories: Collection[str] = ()
) -> Snapshot:
    """Rewrite each table that spans multiple directories into evenly sized files, in one commit.

    `memories` names the `VacancyStateTable` tables, which are deduplicated to the latest row per vacancy.
    """
    base = tables.current()
    return tables.commit(
        tables.prepare(base, _build_compaction_changes(base, base.tables, memories))
    )


def compute_monthly_control_totals(
    tables: StoreTables, pattern: dict[str, Any]
) -> DataFrame:
    """Compute control totals for the four large tables by month, role and seniority. Compaction must preserve them.

    `payload_matches` counts the raw rows that contain `pattern`, and `salary_sum` sums the comparable salaries.
    """
    matches = get_parsed_payloads(tables).select(
        "vacancy_id", json_contains(col("payload"), pattern).alias("matches")
    )
    comparable_salary = when(
        is_comparable_salary(col("currency_code"), col("salary_period")),
        col("salary_mid"),
    )
    return (
        counted_vacancies(tables)
        .select("*", "salary.*")
        .join(matches.hint("merge"), "vacancy_id", "left")
        .groupBy(vacancy_month().alias("month_start"), "role_code", "seniority_level")
        .agg(
            count("*").alias("vacancy_count"),
            count_if("is_active").alias("active_count"),
            count("salary").alias("salary_count"),
            F.sum("link_count").alias("link_count"),
            count("matches").alias("raw_count"),
            count_if("matches").alias("payload_matches"),
            F.sum(comparable_salary).alias("salary_sum"),
        )
    )


def _build_compaction_changes(
    base: Snapshot, names: Collection[str], memories: Collection[str]
) -> dict[str, Replace]:
    def build_change(name: str) -> Replace:
        df = (
            VacancyStateTable(base, name).recall_all()
            if name in memories
            else base.read(name)
        )
        return Replace(df.hint("rebalance"))

    return {
        name: build_change(name) for name in names if len(base.tables[name].folders) > 1
    }
