"""End-to-end record normalization in a single stage with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from vacancylake.records import attributes
from vacancylake.records.fields import cleaned_field
from vacancylake.records.validation import check, is_known_source, rejection_message
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from vacancylake.vocabulary import FIELD_ALIASES

TEXT_FIELDS = ["title", "company_name", "description_text", "vacancy_url"]


def normalize(records: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Convert each raw record into one typed, cleaned and classified vacancy row.

    `records` must contain `source_name`, `collected_at`, `record_no` and `payload`. All input columns
    and rows are preserved: `is_valid` and `is_loadable` hold the validation result, and `message`
    and `broken_rules` explain failures.
    """
    return attributes.with_search_texts(check(records, FIELD_ALIASES)).select(
        *records.columns,
        "source_vacancy_id",
        *(cleaned_field(name).alias(name) for name in TEXT_FIELDS),
        attributes.role_code(taxonomy).alias("role_code"),
        attributes.seniority_level(taxonomy).alias("seniority_level"),
        attributes.coded("employment_type"),
        attributes.work_format().alias("work_format"),
        attributes.city().alias("city"),
        attributes.country().alias("country"),
        "published_at",
        attributes.salary(col("bounds")).alias("salary"),
        attributes.skill_list(taxonomy).alias("skill_list"),
        "is_valid",
        "is_loadable",
        rejection_message().alias("message"),
        "broken_rules",
    )


def to_quarantine_records(normalized_df: DataFrame) -> DataFrame:
    """Project records excluded from a load to the quarantine schema, with the details needed to fix and resend them."""
    return normalized_df.select(
        "batch_id",
        "record_no",
        "source_name",
        "source_vacancy_id",
        "collected_at",
        _quarantine_reason().alias("reason"),
        "message",
        "broken_rules",
        "payload",
    )


def _quarantine_reason() -> Column:
    return (
        when(~is_known_source(), "unknown_source")
        .when(~col("is_valid"), "missing_fields")
        .when(~col("is_loadable"), "broken_constraint")
        .otherwise("dropped_batch")
    )
