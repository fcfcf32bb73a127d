"""Register custom roles and skills, subject to the store's constraints.

A *candidate* is a row with `kind` (role or skill), `code`, `name`, `category` and `turn`, the sort key
for candidates that share a code. A role's category is its group.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    size,
    struct,
)

from vacancylake.functions.columns import all_labels
from vacancylake.functions.times import timestamp_or_now
from vacancylake.operators.groups import get_first_per_group
from vacancylake.quality.constraints import role_checks, skill_checks
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace, VersionedTables
from vacancylake.store.dimensions import ROLES, SKILLS, Dimension

_LABEL_COLUMNS = ["code", "name", "category"]


@dataclass(frozen=True)
class RegistrationResult:
    """Whether the write was committed, and the sorted `broken_rules` for each candidate `kind` and `code`."""

    committed: bool
    codes: DataFrame


def candidates_from_rules(rules: DataFrame) -> DataFrame:
    """Extract candidates from the role and skill rows of a `taxonomy_rules` table."""
    candidates = rules.select(
        "kind", "code", "display_name", "category", "rule_id"
    ).toDF("kind", *_LABEL_COLUMNS, "turn")
    return candidates.filter(col("kind").isin(ROLES.kind, SKILLS.kind))


def candidates_from_entries(entries: DataFrame) -> DataFrame:
    """Extract candidates from the role and skill list of each `staged_vacancies` row."""
    sort_key = struct("entry_id", "pos")
    roles = entries.withColumn("pos", lit(0)).select(
        lit(ROLES.kind), *ROLES.labels, sort_key
    )
    exploded = entries.select("entry_id", posexplode("skill_list")).filter(
        col("col").isNotNull()
    )
    skills = exploded.select(
        lit(SKILLS.kind), *(f"col.{label}" for label in SKILLS.labels), sort_key
    )
    return roles.union(skills).toDF("kind", *_LABEL_COLUMNS, "turn")


def register(
    tables: VersionedTables, candidates: DataFrame, load_time: datetime | None = None
) -> RegistrationResult:
    """Insert the first candidate for each code missing from `job_roles` and `skills`, if all candidates are valid.

    Any violation rejects the entire write, and existing rows are never updated. A null code violates
    `not_null` and is otherwise treated as an empty string.
    """
    base = tables.current()
    now = timestamp_or_now(load_time)
    stored = StoreTables(base.read)
    with ScratchSpace(tables.spark) as scratch:
        deduplicated = scratch.keep(
            candidates.groupBy("kind", *_LABEL_COLUMNS).agg(F.min("turn").alias("turn"))
        )
        validation_results = materialize(
            _find_rule_violations(deduplicated, stored), "registration"
        )
        is_valid = validation_results.filter(size("broken_rules") > 0).isEmpty()
        if is_valid:
            changes = {
                dim.table: Replace(_extend_dimension(dim, stored, deduplicated, now))
                for dim in (ROLES, SKILLS)
            }
            tables.commit(tables.prepare(base, changes))
    return RegistrationResult(is_valid, validation_results)


def _find_rule_violations(candidates: DataFrame, stored: StoreTables) -> DataFrame:
    is_role = col("kind") == ROLES.kind
    has_missing_value = (
        col("code").isNull()
        | col("name").isNull()
        | (is_role & col("category").isNull())
    )
    candidates = candidates.withColumns(
        {"lacks_value": has_missing_value, "code": coalesce("code", lit(""))}
    )

    stored_roles = stored.job_roles.select(ROLES.code, ROLES.name).toDF("code", "name")
    all_roles = candidates.filter(is_role).select("code", "name").union(stored_roles)
    name_conflicts = all_roles.groupBy("name").agg(
        (F.min("code") != F.max("code")).alias("is_contested")
    )
    stored_codes = stored_roles.select("code", lit(True).alias("is_stored"))

    rules = {
        "not_null": col("lacks_value"),
        "role_name": is_role & col("is_contested") & isnull("is_stored"),
    }
    for dimension, checks in ((ROLES, role_checks), (SKILLS, skill_checks)):
        columns = dict(zip(dimension.labels, map(col, _LABEL_COLUMNS), strict=True))
        rules |= {
            name: (col("kind") == dimension.kind) & violated
            for name, violated in checks(columns.get).items()
        }
    return (
        candidates.join(name_conflicts, "name", "left")
        .join(stored_codes, "code", "left")
        .groupBy("kind", "code")
        .agg(
            all_labels({name: bool_or(rules[name]) for name in sorted(rules)}).alias(
                "broken_rules"
            )
        )
    )


def _extend_dimension(
    dimension: Dimension, stored: StoreTables, candidates: DataFrame, load_time: Column
) -> DataFrame:
    first_candidates = get_first_per_group(
        candidates.filter(col("kind") == dimension.kind), ["code"], ["turn"]
    )
    incoming = first_candidates.select(*_LABEL_COLUMNS).toDF(*dimension.labels)
    return dimension.merge(stored, incoming, load_time, overwrite=False).drop("outcome")
