"""Rebuild roles, seniority levels and skill links from the stored raw payloads using a new rules table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from vacancylake.functions.times import timestamp_or_now
from vacancylake.operators.groups import get_first_per_group
from vacancylake.operators.rule_matching import match_rules
from vacancylake.quality.constraints import enforce_constraints
from vacancylake.records.attributes import SEARCH_TEXTS, build_skill_link
from vacancylake.records.fields import with_fields
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import spread
from vacancylake.sources.versioned import Replace
from vacancylake.store.dimensions import ROLES, SKILLS, Dimension
from vacancylake.store.state import StoreState
from vacancylake.store.store import Store
from vacancylake.taxonomy import DEFAULT_TAXONOMY
from vacancylake.vocabulary import UNKNOWN

_FALLBACK_ROLE = DEFAULT_TAXONOMY.fallback_role

# The rule kind matched against each search text, and the payload fields used to build those texts.
_RULE_KINDS = {
    "role_text": "role",
    "level_text": "seniority",
    "listed_text": "skill",
    "mentioned_text": "skill",
}
_SEARCHED_FIELDS = [
    "title",
    "role_hint",
    "seniority_level",
    "skills",
    "description_text",
]


def classify_payloads(raw_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive `role_code`, `seniority_level` and `skill_list` for each raw row's vacancy using `rules`.

    Role and seniority come from the matching rule with the lowest `rule_id`. All matching skill rules apply.
    """

    def value_for_purpose(purpose: str, column_name: str) -> Column:
        return when(col("purpose") == f"{purpose}_text", col(column_name))

    text_structs = [
        struct(
            lit(name).alias("purpose"),
            lit(kind).alias("kind"),
            SEARCH_TEXTS[name]().alias("text"),
        )
        for name, kind in _RULE_KINDS.items()
    ]
    payloads = spread(raw_rows.select("vacancy_id", "source_payload"))
    texts = with_fields(payloads, _SEARCHED_FIELDS, "source_payload").select(
        "vacancy_id", inline(array(text_structs))
    )
    matches = (
        match_rules(texts, ["vacancy_id", "purpose"], rules)
        .groupBy("vacancy_id")
        .agg(
            *(
                min_by("code", value_for_purpose(purpose, "rule_id")).alias(purpose)
                for purpose in ("role", "level")
            ),
            *(
                collect_set(value_for_purpose(purpose, "code")).alias(purpose)
                for purpose in ("listed", "mentioned")
            ),
        )
    )
    slugs = sort_array(coalesce(array_union("listed", "mentioned"), array()))
    return raw_rows.join(matches, "vacancy_id", "left").select(
        "vacancy_id",
        coalesce("role", lit(_FALLBACK_ROLE.code)).alias("role_code"),
        coalesce("level", lit(UNKNOWN)).alias("seniority_level"),
        transform(
            slugs, lambda slug: build_skill_link(slug, array_contains("listed", slug))
        ).alias("skill_list"),
    )


def reclassify(
    store: Store, rules: DataFrame, load_time: datetime | None = None
) -> StoreState:
    """Apply `rules` (in the `taxonomy_rules` schema) to every vacancy that has a raw row, in a single commit.

    Raises `ConstraintViolationError` and leaves the store unchanged if the rules' roles or skills violate a constraint.
    """
    base = store.current()
    tables = base.as_tables()
    now = timestamp_or_now(load_time)
    fallback = store.spark.range(1).select(
        *map(lit, (_FALLBACK_ROLE.code, _FALLBACK_ROLE.name, _FALLBACK_ROLE.category))
    )
    incoming_roles = _build_dimension_rows(
        rules.filter(col("code") != _FALLBACK_ROLE.code), ROLES
    ).union(fallback)
    incoming_roles = incoming_roles.fillna(_FALLBACK_ROLE.category, [ROLES.category])

    with ScratchSpace(store.spark) as scratch:
        roles, skills = scratch.keep_all(
            ROLES.merge(tables, incoming_roles, now, overwrite=False).drop("outcome"),
            SKILLS.merge(
                tables, _build_dimension_rows(rules, SKILLS), now, overwrite=False
            ).drop("outcome"),
        )
        enforce_constraints(
            tables.replacing(job_roles=roles, skills=skills),
            [ROLES.table, SKILLS.table],
        )
        classified = scratch.keep(classify_payloads(tables.raw_source_metadata, rules))
        cohorts = ROLES.resolve(classified, roles).select(
            col("vacancy_id").alias("id"),
            "role_id",
            "seniority_level",
            now.alias("updated_at"),
        )
        vacancies = tables.vacancies.drop(*cohorts.columns[1:]).join(cohorts, "id")
        links = SKILLS.resolve(
            classified.select("vacancy_id", inline("skill_list")), skills
        )
        changes = base.revised(
            {
                "vacancies": vacancies,
                "vacancy_skills": links.withColumn("created_at", now),
            }
        )
        changes |= {ROLES.table: Replace(roles), SKILLS.table: Replace(skills)}
        return store.commit(store.prepare(base, changes))


def _build_dimension_rows(rules: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension row per code, taking the name and category from its rule with the lowest `rule_id`."""
    first_rules = get_first_per_group(
        rules.filter(col("kind") == dimension.kind), ["code"], ["rule_id"]
    )
    return first_rules.select("code", "display_name", "category").toDF(
        *dimension.labels
    )
