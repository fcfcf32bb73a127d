"""The store's row-level constraints, defined once and applied to both nested entries and flat tables.

Each rule is a predicate that is true when a row *violates* it. Except for the not-null rules, a null
input makes the predicate null, so the row passes.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exists,
    explode,
    inline,
    lit,
    lower,
    struct,
    trim,
)

from vacancylake import vocabulary
from vacancylake.functions.columns import all_labels, any_of
from vacancylake.operators.counts import union_all
from vacancylake.schemas import STORE_SCHEMAS, VACANCY_KEY
from vacancylake.sources.tables import StoreTables

# Resolves a column by name: `F.col` for a flat row, `getField` for a struct.
ColumnResolver = Callable[[str], Column]
Rules = dict[str, Column]

_ROLE_REQUIRED = ["role_code", "role_name", "role_group"]
_SKILL_REQUIRED = ["skill_slug", "skill_name"]
_VACANCY_REQUIRED = [
    *VACANCY_KEY,
    "title",
    "company_name",
    "country",
    "seniority_level",
    "employment_type",
    "work_format",
    "collected_at",
]
_SALARY_REQUIRED = ["currency_code", "gross_type", "salary_period"]
_LINK_REQUIRED = ["is_required", "match_source"]
_RAW_REQUIRED = ["source_payload", "parser_version"]

_UNIQUE_KEYS = {
    "job_roles": [["id"], ["role_code"], ["role_name"]],
    "skills": [["id"], ["skill_slug"]],
    "vacancies": [["id"], VACANCY_KEY],
    "salary_info": [["vacancy_id"]],
    "vacancy_skills": [["vacancy_id", "skill_id"]],
    "raw_source_metadata": [["id"], ["vacancy_id"]],
}


class ConstraintViolationError(ValueError):
    """Raised when an entire write is rejected because it would violate the store's constraints."""


def vacancy_rules() -> Rules:
    """Return the rules for the vacancy and role columns of a staged entry."""
    has_null = _any_null(col, _VACANCY_REQUIRED + _ROLE_REQUIRED)
    return {"not_null": has_null, **role_checks(col), **_vacancy_checks(col)}


def detail_rules() -> Rules:
    """Return the rules for the salary, skill list and lineage of a staged entry. A null struct or list passes."""
    salary = col("salary")
    lineage = col("lineage")
    salary_rules = {
        "salary_not_null": _any_null(salary.getField, _SALARY_REQUIRED),
        **_salary_checks(salary.getField),
    }

    def any_skill(predicate: Callable[[ColumnResolver], Column]) -> Column:
        return exists("skill_list", lambda skill: predicate(skill.getField))

    return {
        **{
            name: salary.isNotNull() & is_violated
            for name, is_violated in salary_rules.items()
        },
        "skill_not_null": any_skill(
            lambda get_col: _any_null(get_col, _SKILL_REQUIRED + _LINK_REQUIRED)
        ),
        "skill_slug": any_skill(lambda get_col: skill_checks(get_col)["skill_slug"]),
        "skill_category": any_skill(
            lambda get_col: skill_checks(get_col)["skill_category"]
        ),
        "match_source": any_skill(
            lambda get_col: _link_checks(get_col)["match_source"]
        ),
        "lineage_not_null": lineage.isNotNull()
        & _any_null(lineage.getField, _RAW_REQUIRED),
        "http_status": _raw_checks(lineage.getField)["http_status"],
    }


def violated_entry_rules() -> Column:
    """Return an array column with the names of all rules that a staged entry violates."""
    return all_labels(vacancy_rules() | detail_rules())


def find_entry_violations(entries: DataFrame, rules: Rules) -> DataFrame:
    """Return the violations of `rules` as distinct (`entry_id`, `rule_name`) pairs."""
    return entries.select(
        "entry_id", explode(all_labels(rules)).alias("rule_name")
    ).distinct()


def store_violations(
    tables: StoreTables, names: Collection[str] = tuple(STORE_SCHEMAS)
) -> DataFrame:
    """Count the violating rows per store table and rule. Each table is scanned once."""
    constraints = {
        "job_roles": (["id", *_ROLE_REQUIRED], role_checks),
        "skills": (["id", "is_active", *_SKILL_REQUIRED], skill_checks),
        "vacancies": (
            ["id", "role_id", "is_active", "updated_at", *_VACANCY_REQUIRED],
            _vacancy_checks,
        ),
        "salary_info": (["vacancy_id", *_SALARY_REQUIRED], _salary_checks),
        "vacancy_skills": (["vacancy_id", "skill_id", *_LINK_REQUIRED], _link_checks),
        "raw_source_metadata": (
            ["id", "vacancy_id", "source_name", "collected_at", *_RAW_REQUIRED],
            _raw_checks,
        ),
    }

    def count_violations(table: str, rules: Rules) -> DataFrame:
        checked_rows = F.count("*").alias("checked_rows")
        rule_counts = [
            struct(
                lit(name).alias("rule_name"),
                checked_rows,
                count_if(is_violated).alias("broken_rows"),
            )
            for name, is_violated in rules.items()
        ]
        aggregated = tables[table].agg(array(*rule_counts).alias("findings"))
        return aggregated.select(lit(table).alias("table_name"), inline("findings"))

    return union_all(
        count_violations(
            table,
            {"not_null": _any_null(col, [*required, "created_at"]), **checks(col)},
        )
        for table, (required, checks) in constraints.items()
        if table in names
    )


def enforce_constraints(tables: StoreTables, names: Collection[str]) -> None:
    """Raise `ConstraintViolationError` if any of the named tables violates a row constraint or a unique key."""
    if not names:
        return
    duplicate_counts = (
        tables[name]
        .groupBy(*key)
        .count()
        .select(lit(name), lit(f"unique({', '.join(key)})"), F.sum(col("count") - 1))
        .toDF("table_name", "rule_name", "broken_rows")
        for name in names
        for key in _UNIQUE_KEYS[name]
    )
    violation_counts = union_all(
        [store_violations(tables, names).drop("checked_rows"), *duplicate_counts]
    )
    if violations := sorted(violation_counts.filter(col("broken_rows") > 0).collect()):
        raise ConstraintViolationError(
            "; ".join(
                f"{table}: {rule} is broken by {count} row(s)"
                for table, rule, count in violations
            )
        )


def role_checks(get_col: ColumnResolver) -> Rules:
    """Return the rules for a role's code and group."""
    return {
        "role_code": ~get_col("role_code").rlike(r"^[a-z0-9_]+\z"),
        "role_group": ~get_col("role_group").isin(*vocabulary.ROLE_GROUPS),
    }


def skill_checks(get_col: ColumnResolver) -> Rules:
    """Return the rules for a skill's slug and category."""
    return {
        "skill_slug": get_col("skill_slug") != lower(get_col("skill_slug")),
        "skill_category": trim(get_col("skill_category")) == "",
    }


def _vacancy_checks(get_col: ColumnResolver) -> Rules:
    return {
        "source_name": ~get_col("source_name").isin(*vocabulary.KNOWN_SOURCES),
        "seniority_level": ~get_col("seniority_level").isin(
            *vocabulary.SENIORITY_LEVELS
        ),
        "employment_type": ~get_col("employment_type").isin(
            *vocabulary.EMPLOYMENT_TYPES
        ),
        "work_format": ~get_col("work_format").isin(*vocabulary.WORK_FORMATS),
        "country": trim(get_col("country")) == "",
        "published_at": get_col("published_at") > get_col("collected_at"),
        "vacancy_url": ~get_col("vacancy_url").rlike(vocabulary.URL_PATTERN),
    }


def _salary_checks(get_col: ColumnResolver) -> Rules:
    salary_from = get_col("salary_from")
    salary_to = get_col("salary_to")
    return {
        "salary_empty": salary_from.isNull() & salary_to.isNull(),
        "salary_negative": (salary_from < 0) | (salary_to < 0),
        "salary_reversed": salary_from > salary_to,
        "currency_code": ~get_col("currency_code").isin(*vocabulary.CURRENCIES),
        "gross_type": ~get_col("gross_type").isin(*vocabulary.GROSS_TYPES),
        "salary_period": ~get_col("salary_period").isin(*vocabulary.SALARY_PERIODS),
    }


def _link_checks(get_col: ColumnResolver) -> Rules:
    return {"match_source": ~get_col("match_source").isin(*vocabulary.MATCH_SOURCES)}


def _raw_checks(get_col: ColumnResolver) -> Rules:
    return {
        "source_name": ~get_col("source_name").isin(*vocabulary.KNOWN_SOURCES),
        "http_status": ~get_col("http_status").between(100, 599),
        "source_url": ~get_col("source_url").rlike(vocabulary.URL_PATTERN),
    }


def _any_null(get_col: ColumnResolver, names: Iterable[str]) -> Column:
    return any_of(get_col(name).isNull() for name in names)
