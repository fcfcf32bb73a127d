"""Standalone jobs that run each normalization step on the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.functions.times import vacancy_month
from vacancylake.records import attributes, history
from vacancylake.records.fields import (
    cleaned_field,
    listed_skills,
    raw_field,
    with_fields,
)
from vacancylake.records.normalize import TEXT_FIELDS, normalize
from vacancylake.schemas import SALARY_COLUMNS, VACANCY_KEY
from vacancylake.sources.tables import read_feed
from vacancylake.vocabulary import FIELD_ALIASES


def conform_aliased_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's source-specific keys to a common schema of nineteen raw fields."""
    records = with_fields(read_feed(spark, data_dir))
    return records.select(
        "record_id", *(raw_field(name).alias(name) for name in FIELD_ALIASES)
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up markup, character references and extra whitespace in each record's text fields."""
    records = with_fields(read_feed(spark, data_dir), TEXT_FIELDS)
    return records.select(
        "record_id", *(cleaned_field(name).alias(name) for name in TEXT_FIELDS)
    )


def split_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's skills field (an array or delimited string) into one numbered row per item."""
    records = with_fields(read_feed(spark, data_dir), ["skills"])
    items_df = records.select(
        "record_id", posexplode(listed_skills()).alias("position", "item_text")
    )
    return items_df.select(
        "record_id", (col("position") + 1).cast("bigint").alias("item_no"), "item_text"
    )


def classify_role_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record's role and seniority level using the default taxonomy."""
    records = with_fields(
        read_feed(spark, data_dir), ["title", "role_hint", "seniority_level"]
    )
    return attributes.with_search_texts(records, ["role_text", "level_text"]).select(
        "record_id",
        attributes.role_code().alias("role_code"),
        attributes.seniority_level().alias("seniority_level"),
    )


def map_work_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's employment type and work format."""
    records = with_fields(
        read_feed(spark, data_dir),
        ["employment_type", "work_format", "title", "description_text"],
    )
    return attributes.with_search_texts(records, ["mentioned_text"]).select(
        "record_id",
        attributes.coded("employment_type"),
        attributes.work_format().alias("work_format"),
    )


def derive_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's city and country from the explicit fields or the free-form location."""
    return with_fields(
        read_feed(spark, data_dir), ["city", "country", "location"]
    ).select(
        "record_id",
        attributes.city().alias("city"),
        attributes.country().alias("country"),
    )


def parse_published_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication timestamp, flag unparseable values and derive the reporting month."""
    records = with_fields(read_feed(spark, data_dir), ["published_at"])
    return records.withColumn("published_at", attributes.published_at()).select(
        "record_id",
        "published_at",
        (
            cleaned_field("published_at").isNotNull() & col("published_at").isNull()
        ).alias("unreadable"),
        vacancy_month().alias("month_start"),
    )


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed salary columns for each record with at least one parseable bound."""
    return (
        with_fields(read_feed(spark, data_dir), SALARY_COLUMNS)
        .withColumn("bounds", with_pushdown_barrier(attributes.salary_bounds()))
        .withColumn("salary", attributes.salary(col("bounds")))
        .filter(col("salary").isNotNull())
        .select("record_id", "salary.*")
    )


def extract_record_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's skills using the default taxonomy, as required (listed) or optional (only mentioned)."""
    records = with_fields(
        read_feed(spark, data_dir), ["skills", "title", "description_text"]
    )
    search_texts_df = attributes.with_search_texts(
        records, ["listed_text", "mentioned_text"]
    )
    return search_texts_df.select("record_id", inline(attributes.skill_list()))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid record into a flat, typed and classified vacancy row."""
    return (
        normalize(read_feed(spark, data_dir))
        .filter("is_valid")
        .select(
            "record_id",
            *VACANCY_KEY,
            "collected_at",
            *TEXT_FIELDS,
            "role_code",
            "seniority_level",
            "employment_type",
            "work_format",
            "city",
            "country",
            "published_at",
            "salary.*",
            attributes.concat_skill_slugs(is_required=True).alias("required_skills"),
            attributes.concat_skill_slugs(is_required=False).alias("optional_skills"),
            col("is_loadable").alias("loadable"),
        )
        .drop("overflowed")
    )


def payload_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's canonical payload and checksum, with the number of records that share its content."""
    return history.fingerprints(read_feed(spark, data_dir))


def latest_record_per_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest valid record for each vacancy."""
    return history.get_latest_records(read_feed(spark, data_dir))


def vacancy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vacancy's version history from its records in the feed."""
    return history.versions(read_feed(spark, data_dir))
