"""Normalize manually staged, nested entries into the six flat tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, size

from vacancylake.functions.documents import checksum
from vacancylake.functions.times import timestamp_or_now
from vacancylake.operators.groups import get_first_per_group, get_last_per_group
from vacancylake.operators.ids import assign_surrogate_ids
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.quality.constraints import violated_entry_rules
from vacancylake.schemas import POSTING_COLUMNS, VACANCY_KEY
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace
from vacancylake.store.dimensions import ROLES, SKILLS, Dimension
from vacancylake.store.merge import with_vacancy_ids
from vacancylake.store.state import StoreState
from vacancylake.store.store import Store

REJECTED_ENTRIES_TABLE = "refused_entries"

_LIST_ORDER = ["entry_id", "position"]


def insert_if_absent(
    store: Store, entries: DataFrame, load_time: datetime | None = None
) -> StoreState:
    """Insert missing rows into each table in a single commit, without updating existing rows.

    Deduplication keeps the lowest `entry_id`, then the first list position. Tables are handled separately,
    so an existing vacancy can gain a salary, a raw row or a skill link. Entries that violate a constraint
    are quarantined in the `refused_entries` table with their `broken_rules`.
    """
    base = store.current()
    stored = base.as_tables()
    now = timestamp_or_now(load_time)
    with ScratchSpace(store.spark) as scratch:
        checked_entries = scratch.keep(
            entries.withColumn("broken_rules", violated_entry_rules())
        )
        valid_entries = checked_entries.filter(size("broken_rules") == 0)
        keys = scratch.keep(valid_entries.select(*VACANCY_KEY).distinct())
        roles, skills, ids = scratch.keep_all(
            _add_missing_codes(ROLES, stored, valid_entries, ["entry_id"], now),
            _add_missing_codes(
                SKILLS, stored, _explode_skills(valid_entries), _LIST_ORDER, now
            ),
            with_vacancy_ids(keys, stored, among=keys),
        )
        changes = {
            "job_roles": Replace(roles),
            "skills": Replace(skills),
            REJECTED_ENTRIES_TABLE: Replace(
                checked_entries.filter(size("broken_rules") > 0)
            ),
        }
        missing_rows = _find_missing_rows(valid_entries, stored, roles, skills, ids)
        audit_columns = {"created_at": now, "updated_at": now}
        changes |= base.extended(
            {
                name: rows.withColumns(audit_columns)
                for name, rows in missing_rows.items()
            }
        )
        return store.commit(store.prepare(base, changes))


def get_latest_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the valid entry with the highest `entry_id` for each vacancy."""
    return get_last_per_group(
        entries.filter(size(violated_entry_rules()) == 0), VACANCY_KEY, ["entry_id"]
    )


def _find_missing_rows(
    entries: DataFrame,
    stored: StoreTables,
    roles: DataFrame,
    skills: DataFrame,
    ids: DataFrame,
) -> dict[str, DataFrame]:
    """Return the rows from `entries` that are missing from the four large tables, given the IDs for all their keys."""

    def get_first_entries(df: DataFrame, *columns: str) -> DataFrame:
        candidates = df.select(*VACANCY_KEY, "entry_id", *columns)
        return get_first_per_group(candidates, VACANCY_KEY, ["entry_id"]).join(
            ids, VACANCY_KEY
        )

    def get_existing_rows(name: str) -> DataFrame:
        return filter_by_keys(stored[name], ids.select("vacancy_id"))

    vacancies = ROLES.resolve(
        get_first_entries(entries, "role_code", *POSTING_COLUMNS).filter("is_new"),
        roles,
    )
    salaries = get_first_entries(entries.filter(col("salary").isNotNull()), "salary.*")
    links = get_first_per_group(
        _explode_skills(entries), [*VACANCY_KEY, "skill_slug"], _LIST_ORDER
    ).join(ids, VACANCY_KEY)
    links = SKILLS.resolve(links, skills)
    raw_rows = (
        get_first_entries(
            entries.filter(col("lineage").isNotNull()),
            "lineage.*",
            "vacancy_url",
            "collected_at",
        )
        .join(get_existing_rows("raw_source_metadata"), "vacancy_id", "left_anti")
        .withColumnRenamed("vacancy_url", "source_url")
        .withColumns(
            {
                "id": lit(None).cast("bigint"),
                "checksum": checksum(col("source_payload")),
            }
        )
    )
    return {
        "vacancies": vacancies.withColumnRenamed("vacancy_id", "id").withColumn(
            "is_active", lit(True)
        ),
        "salary_info": salaries.join(
            get_existing_rows("salary_info"), "vacancy_id", "left_anti"
        ),
        "vacancy_skills": links.join(
            get_existing_rows("vacancy_skills").hint("merge"),
            ["vacancy_id", "skill_id"],
            "left_anti",
        ),
        "raw_source_metadata": assign_surrogate_ids(
            raw_rows, "id", ["vacancy_id"], stored.raw_source_metadata
        ),
    }


def _explode_skills(entries: DataFrame) -> DataFrame:
    exploded = entries.select(
        *VACANCY_KEY, "entry_id", posexplode("skill_list").alias("position", "skill")
    )
    return exploded.select(*VACANCY_KEY, *_LIST_ORDER, "skill.*")


def _add_missing_codes(
    dimension: Dimension,
    stored: StoreTables,
    candidates: DataFrame,
    order_by: list[str],
    load_time: Column,
) -> DataFrame:
    """Return the dimension with missing codes added, using the labels of each code's first candidate."""
    first_candidates = get_first_per_group(
        candidates.select(*dimension.labels, *order_by), [dimension.code], order_by
    )
    return dimension.merge(stored, first_candidates, load_time, overwrite=False).drop(
        "outcome"
    )
