"""Column expressions that derive vacancy attributes from record fields.

Text-matching expressions read a precomputed column, so the text is built once regardless of the
number of search terms (see `with_search_texts`). Large expressions are cached per process, since
every node costs a JVM call and a stream reuses the same expressions for each micro-batch.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    size,
    struct,
    try_element_at,
    when,
)

from vacancylake import vocabulary
from vacancylake.functions.columns import any_of, first_label
from vacancylake.functions.numbers import as_money, midpoint, overflows, parse_amount
from vacancylake.functions.terms import contains_any, concat_lower
from vacancylake.functions.text import split_on_commas
from vacancylake.functions.times import parse_instant
from vacancylake.records.fields import cleaned_field, listed_skills
from vacancylake.schemas import MONEY
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Concept, Taxonomy, Term

_SALARY_TYPE = f"""struct<
    salary_from {MONEY}, salary_to {MONEY}, salary_mid {MONEY}, overflowed boolean,
    currency_code string, gross_type string, salary_period string>"""
_SKILL_LINKS_TYPE = (
    "array<struct<skill_slug string, is_required boolean, match_source string>>"
)

# Lowercase search columns used to match the role, seniority level, required skills and optional
# skills. Listed skills are concatenated, so a phrase can match across two items.
SEARCH_TEXTS = {
    "role_text": lambda: concat_lower(
        cleaned_field("title"), cleaned_field("role_hint")
    ),
    "level_text": lambda: concat_lower(
        cleaned_field("title"), cleaned_field("seniority_level")
    ),
    "listed_text": lambda: concat_lower(listed_skills()),
    "mentioned_text": lambda: concat_lower(
        cleaned_field("title"), cleaned_field("description_text")
    ),
}


def with_search_texts(
    records: DataFrame, names: Iterable[str] = SEARCH_TEXTS
) -> DataFrame:
    """Add the named `SEARCH_TEXTS` columns to records already processed by `with_fields`."""
    return records.withColumns({name: SEARCH_TEXTS[name]() for name in names})


@cache
def role_code(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Return the code of the first taxonomy role that matches `role_text`, or of the fallback role."""
    return _first_matching_code(
        "role_text",
        {role.code: role.terms for role in taxonomy.roles},
        taxonomy.fallback_role.code,
    )


@cache
def seniority_level(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Return the first taxonomy level that matches `level_text` (the lowest match in the default taxonomy)."""
    return _first_matching_code("level_text", taxonomy.levels, vocabulary.UNKNOWN)


@cache
def skill_list(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Return the skills matched in `listed_text` or `mentioned_text` as `build_skill_link` structs, sorted by slug."""

    def match_skill(skill: Concept) -> Column:
        required, optional = (
            array(build_skill_link(lit(skill.code), lit(is_listed)))
            for is_listed in (True, False)
        )
        return (
            when(contains_any(col("listed_text"), skill.terms), required)
            .when(contains_any(col("mentioned_text"), skill.terms), optional)
            .otherwise(array())
        )

    sorted_skills = sorted(taxonomy.skills, key=lambda skill: skill.code)
    return concat(array().cast(_SKILL_LINKS_TYPE), *map(match_skill, sorted_skills))


def build_skill_link(slug: Column, is_listed: Column) -> Column:
    """Build a skill link struct: required if the employer listed the skill, optional if it is only mentioned."""
    return struct(
        slug.alias("skill_slug"),
        is_listed.alias("is_required"),
        when(is_listed, "manual").otherwise("regex").alias("match_source"),
    )


def concat_skill_slugs(is_required: bool | None = None) -> Column:
    """Return the slugs in the `skill_list` column as a comma-separated string, optionally filtered by `is_required`."""
    links = col("skill_list")
    if is_required is not None:
        links = F.filter(links, lambda link: link["is_required"] == is_required)
    return array_join(links["skill_slug"], ",")


def recognized(field: str) -> Column:
    """Map one of the `CODED_FIELDS` to its canonical value, or null if it is missing or unrecognized."""
    aliases_by_value, _ = vocabulary.CODED_FIELDS[field]
    text = lower(cleaned_field(field))
    return first_label(
        {value: text.isin(*aliases) for value, aliases in aliases_by_value.items()},
        None,
    )


def coded(field: str) -> Column:
    """Return the canonical value from `recognized`, replacing null with the field's default."""
    _, default = vocabulary.CODED_FIELDS[field]
    return coalesce(recognized(field), lit(default)).alias(field)


def work_format() -> Column:
    """Infer the work format from keywords in the work format field and `mentioned_text`, with equal priority."""
    texts = [lower(cleaned_field("work_format")), col("mentioned_text")]
    conditions = {
        name: any_of(text.contains(hint) for text in texts for hint in hints)
        for name, hints in vocabulary.WORK_FORMAT_HINTS.items()
    }
    return first_label(conditions, vocabulary.UNKNOWN)


def city() -> Column:
    """Return the city field, falling back to the first comma-separated part of the location."""
    return coalesce(
        cleaned_field("city"), get(split_on_commas(cleaned_field("location")), 0)
    )


def country() -> Column:
    """Return the country field, falling back to the last part of a multi-part location, then to the default."""
    location_parts = split_on_commas(cleaned_field("location"))
    last_part = when(size(location_parts) > 1, try_element_at(location_parts, lit(-1)))
    return coalesce(
        cleaned_field("country"), last_part, lit(vocabulary.DEFAULT_COUNTRY)
    )


@cache
def published_at() -> Column:
    """Parse the publication timestamp, returning null if it is missing or unparseable."""
    return parse_instant(cleaned_field("published_at"))


@cache
def salary_bounds() -> Column:
    """Parse the salary bounds into a struct of `low` and `high` amounts, not yet cast to the money type."""
    return struct(
        parse_amount(cleaned_field("salary_from")).alias("low"),
        parse_amount(cleaned_field("salary_to")).alias("high"),
    )


def salary(bounds: Column) -> Column:
    """Build the salary struct from `salary_bounds` and the other salary fields, or null if neither bound parses."""
    low, high = bounds["low"], bounds["high"]
    amounts = [as_money(low), as_money(high)]
    coded_columns = map(coded, ["currency_code", "gross_type", "salary_period"])
    salary_struct = struct(
        *amounts, midpoint(*amounts), overflows(low) | overflows(high), *coded_columns
    )
    return when(low.isNotNull() | high.isNotNull(), salary_struct.cast(_SALARY_TYPE))


def _first_matching_code(
    text_column: str, terms_by_code: Mapping[str, Iterable[Term]], default: str
) -> Column:
    return first_label(
        {
            code: contains_any(col(text_column), terms)
            for code, terms in terms_by_code.items()
        },
        default,
    )
