"""Merge duplicate or retired roles and skills into their replacements, so the marts do not split their demand."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from vacancylake.functions.times import timestamp_or_now
from vacancylake.operators.groups import get_first_per_group
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace
from vacancylake.store.dimensions import ROLES, SKILLS, Dimension
from vacancylake.store.state import StoreState
from vacancylake.store.store import Store


@dataclass(frozen=True)
class CodeMappings:
    """Mappings from obsolete role codes and skill slugs to their replacements."""

    roles: Mapping[str, str] = field(default_factory=dict)
    skills: Mapping[str, str] = field(default_factory=dict)


def merge_codes(
    store: Store, mappings: CodeMappings, run_time: datetime | None = None
) -> StoreState:
    """Remap vacancies and skill links to the targets in `mappings` and delete the obsolete codes, in one commit.

    Mappings that reference an unknown code are skipped, so a rerun writes nothing. Chained mappings resolve
    to their final target, and a cycle raises `ValueError`. Duplicate links between a vacancy and a skill are
    deduplicated, preferring required over optional and then the lowest original skill id. Only affected
    vacancies are written, with `updated_at` set to `run_time`.
    """
    base = store.current()
    tables = base.as_tables()
    role_map = _resolve_target_ids(tables, ROLES, mappings.roles)
    skill_map = _resolve_target_ids(tables, SKILLS, mappings.skills)
    if not role_map and not skill_map:
        return base

    affected_by_role = tables.vacancies.filter(col("role_id").isin(*role_map)).select(
        "id"
    )
    affected_by_skill = tables.vacancy_skills.filter(
        col("skill_id").isin(*skill_map)
    ).select("vacancy_id")
    with ScratchSpace(store.spark) as scratch:
        affected_ids = scratch.keep(
            affected_by_role.union(affected_by_skill).distinct()
        )
        vacancies = filter_by_keys(tables.vacancies, affected_ids).withColumns(
            {
                "role_id": _mapped("role_id", role_map),
                "updated_at": timestamp_or_now(run_time),
            }
        )
        links = _remap_skill_links(
            filter_by_keys(tables.vacancy_skills, affected_ids.toDF("vacancy_id")),
            skill_map,
        )
        changes = base.revised({"vacancies": vacancies, "vacancy_skills": links})
        for dimension, id_map in ((ROLES, role_map), (SKILLS, skill_map)):
            changes[dimension.table] = Replace(
                tables[dimension.table].filter(~col("id").isin(*id_map))
            )
        return store.commit(store.prepare(base, changes))


def _resolve_target_ids(
    tables: StoreTables, dimension: Dimension, code_map: Mapping[str, str]
) -> dict[int, int]:
    """Map the id of each obsolete code to the id of its final target."""
    referenced_df = tables[dimension.table].filter(
        col(dimension.code).isin(*code_map, *code_map.values())
    )
    ids = dict(referenced_df.select(dimension.code, "id").collect())
    valid_map = {
        code: target
        for code, target in code_map.items()
        if code != target and {code, target} <= ids.keys()
    }

    def resolve_target(code: str) -> str:
        for _ in valid_map:
            code = valid_map.get(code, code)
        if code in valid_map:
            raise ValueError(
                f"the {dimension.kind} {code!r} is folded into itself by way of others"
            )
        return code

    return {ids[code]: ids[resolve_target(code)] for code in valid_map}


def _mapped(column: str, id_map: Mapping[int, int]) -> Column:
    return coalesce(
        *(when(col(column) == old_id, new_id) for old_id, new_id in id_map.items()),
        column,
    )


def _remap_skill_links(links: DataFrame, id_map: Mapping[int, int]) -> DataFrame:
    sort_columns = {"is_optional": ~col("is_required"), "former_id": col("skill_id")}
    remapped_links = links.withColumns(
        sort_columns | {"skill_id": _mapped("skill_id", id_map)}
    )
    return get_first_per_group(
        remapped_links, ["vacancy_id", "skill_id"], list(sort_columns)
    )
