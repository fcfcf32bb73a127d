"""Validate records and check them against the store's constraints.

A record is *valid* if its source is known and it has the required fields. A valid record is
*loadable* unless it violates a store constraint, in which case it is *refused*.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    struct,
    transform,
    when,
)

from vacancylake.functions.columns import all_labels, with_pushdown_barrier
from vacancylake.functions.documents import as_json
from vacancylake.functions.numbers import exceeds, is_negative, overflows
from vacancylake.records import attributes
from vacancylake.records.fields import (
    cleaned_field,
    variant_field,
    raw_field,
    with_fields,
)
from vacancylake.vocabulary import KNOWN_SOURCES, REQUIRED_FIELDS, URL_PATTERN

_CONSTRAINED_FIELDS = ("salary_from", "salary_to", "vacancy_url", "published_at")

# JSON-encoded IDs that are not useful labels in error messages: any representation of zero, false, [] and {}.
_EMPTY_ID_PATTERN = r"^(-?0(\.0+)?([eE].*)?|false|\[\]|\{\})$"


def validate(records: DataFrame, extra_fields: Iterable[str] = ()) -> DataFrame:
    """Extract the required fields and `extra_fields`, then add `source_vacancy_id`, `missing_fields` and `is_valid`."""
    missing_fields = all_labels(
        {name: cleaned_field(name).isNull() for name in REQUIRED_FIELDS}
    )
    return with_fields(records, [*REQUIRED_FIELDS, *extra_fields]).withColumns(
        {
            "source_vacancy_id": raw_field("source_vacancy_id"),
            "missing_fields": missing_fields,
            "is_valid": is_known_source() & (size(missing_fields) == 0),
        }
    )


def check(records: DataFrame, extra_fields: Iterable[str] = ()) -> DataFrame:
    """Run `validate` and the constraint checks, adding `published_at`, `bounds`, `broken_rules` and `is_loadable`."""
    typed_fields = struct(
        attributes.published_at().alias("published_at"),
        attributes.salary_bounds().alias("bounds"),
    )
    low = col("typed.bounds.low")
    high = col("typed.bounds.high")
    violations = all_labels(
        {
            "salary_negative": is_negative(low) | is_negative(high),
            "salary_reversed": exceeds(low, high),
            "salary_overflow": overflows(low) | overflows(high),
            "url_format": ~cleaned_field("vacancy_url").rlike(URL_PATTERN),
            "published_after_collected": col("typed.published_at")
            > col("collected_at"),
        }
    )
    return (
        validate(records, [*_CONSTRAINED_FIELDS, *extra_fields])
        .withColumn("typed", typed_fields)
        .withColumn("typed", with_pushdown_barrier(col("typed")))
        .select("*", "typed.*", violations.alias("broken_rules"))
        .withColumn("is_loadable", col("is_valid") & (size("broken_rules") == 0))
        .drop("typed")
    )


def is_known_source() -> Column:
    """Return whether `source_name` exactly matches a source that the store accepts."""
    return col("source_name").isin(*KNOWN_SOURCES)


def violates_constraints() -> Column:
    """Return whether a record processed by `check` is valid but violates a constraint."""
    return col("is_valid") & ~col("is_loadable")


def record_label() -> Column:
    """Return a record's label for error messages: its ID, or its batch position if the ID is missing or falsy."""
    has_id = ~as_json(variant_field("source_vacancy_id")).rlike(_EMPTY_ID_PATTERN)
    return when(has_id, col("source_vacancy_id")).otherwise(
        concat(lit("row_"), "record_no")
    )


def rejection_message() -> Column:
    """Build the loader's error message for missing required fields, or null if none are missing."""
    errors = transform(
        "missing_fields", lambda name: concat(lit("Missing required field: "), name)
    )
    return when(
        size("missing_fields") > 0,
        concat(record_label(), lit(": "), array_join(errors, ", ")),
    )


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count checked records by validation result."""
    return [
        count("*").alias("total_records"),
        count_if("is_valid").alias("valid_records"),
        count_if(~col("is_valid")).alias("invalid_records"),
        count_if(violates_constraints()).alias("refused_records"),
    ]
