"""Resolve source-specific payload keys to the logical fields of a record."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, split

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.functions.documents import (
    allow_repeated_keys,
    as_list,
    as_text,
    as_texts,
    parse_members,
)
from vacancylake.functions.text import clean_texts
from vacancylake.vocabulary import FIELD_ALIASES

# Delimiters for a skill list sent as a single string.
_SKILL_SEPARATORS = r"[;\n|,]+"


def with_fields(
    records: DataFrame,
    field_names: Iterable[str] = FIELD_ALIASES,
    payload_column: str = "payload",
) -> DataFrame:
    """Add `is_readable` and the named fields, accessed with `cleaned_field`, `raw_field` and `variant_field`.

    Each field takes the value of its first alias that is non-null and non-empty after cleaning;
    `0`, `false` and `[]` count as present. A payload is readable if it is a JSON object. Each payload
    is parsed once, and the keys of unrequested fields are skipped.
    """
    allow_repeated_keys(records.sparkSession)
    field_names = list(dict.fromkeys(field_names))
    keys = [key for name in field_names for key in FIELD_ALIASES[name]]
    values = F.expr(f"array({', '.join(f'string(members.{key})' for key in keys)})")
    field_exprs = [
        expr for name in field_names for expr in _build_field_sql(name, keys)
    ]
    return (
        records.withColumn("members", parse_members(col(payload_column), keys))
        .withColumn("texts", clean_texts(as_texts(values)))
        .withColumn("texts", with_pushdown_barrier(col("texts")))
        .selectExpr("*", "members IS NOT NULL AS is_readable", *field_exprs)
        .drop("members", "texts")
    )


def cleaned_field(name: str) -> Column:
    """Return a field as cleaned text, or null if it is missing."""
    return col(f"cleaned_{name}")


def variant_field(name: str) -> Column:
    """Return a field's original source value as a variant."""
    return col(f"sent_{name}")


def raw_field(name: str) -> Column:
    """Return a field as a string, without cleaning or trimming."""
    return as_text(variant_field(name))


@cache
def listed_skills() -> Column:
    """Return the cleaned, non-blank items of the skills field in order, or an empty array if there are none.

    An array is read element by element. A string is split before cleaning, so the semicolon in an
    HTML character reference also acts as a delimiter.
    """
    items = coalesce(
        as_texts(as_list(variant_field("skills"), "string")),
        split(raw_field("skills"), _SKILL_SEPARATORS),
        array(),
    )
    return array_compact(clean_texts(items))


def _build_field_sql(name: str, keys: list[str]) -> tuple[str, str]:
    """Build SQL for a field's cleaned and variant columns. `texts` must hold the cleaned values in `keys` order."""
    text_exprs = {key: f"texts[{keys.index(key)}]" for key in FIELD_ALIASES[name]}
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN members.{key}"
        for key, expr in text_exprs.items()
    )
    return (
        f"coalesce({', '.join(text_exprs.values())}) AS cleaned_{name}",
        f"CASE {when_clauses} END AS sent_{name}",
    )
