"""Data quality jobs over the tables in a data directory.

Jobs that persist results write them to `output_dir`, defaulting to a new working directory.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size, when

from vacancylake.quality import constraints, health, integrity, payloads, rule_effects
from vacancylake.records import validation
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.tables import StoreTables, read_feed, read_table
from vacancylake.sources.versioned import Replace

PROMOTED_WITH_RELOCATION = {"meta": {"promoted": True}, "tags": ["relocation"]}


def reject_invalid_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the feed into `verdict=rejected` and `verdict=accepted` in one pass and return the rejected records."""
    feed = read_feed(spark, data_dir)
    validated = validation.validate(feed).select(
        *feed.columns,
        validation.record_label().alias("record_label"),
        validation.rejection_message().alias("message"),
        when(size("missing_fields") > 0, "rejected")
        .otherwise("accepted")
        .alias("verdict"),
    )
    output = open_output_tables(spark, output_dir, "screened")
    snapshot = output.commit(
        output.prepare(
            output.current(), {"records": Replace(validated, partition_by=["verdict"])}
        )
    )
    rejected = snapshot.read("records").filter(col("verdict") == "rejected")
    return rejected.select("record_id", "batch_id", "record_label", "message")


def quarantine_constraint_breaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that pass validation but violate store constraints, and return one row per violation."""
    feed = read_feed(spark, data_dir)
    checked = validation.check(feed)
    rejected = checked.filter(validation.violates_constraints()).select(
        *feed.columns, "source_vacancy_id", "broken_rules"
    )
    quarantine = (
        open_output_tables(spark, output_dir, "quarantine")
        .publish({"quarantine": rejected})
        .read("quarantine")
    )
    return quarantine.select(
        "record_id",
        explode("broken_rules").alias("rule_name"),
        "batch_id",
        *VACANCY_KEY,
    )


def audit_vacancy_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancy and role constraint violations for each staged entry."""
    return constraints.find_entry_violations(
        read_table(spark, data_dir, "staged_vacancies"), constraints.vacancy_rules()
    )


def audit_detail_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary, skill, skill link and lineage constraint violations for each staged entry."""
    return constraints.find_entry_violations(
        read_table(spark, data_dir, "staged_vacancies"), constraints.detail_rules()
    )


def audit_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each row constraint. A valid store has zero violations."""
    return constraints.store_violations(StoreTables.in_folder(spark, data_dir))


def audit_repeated_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify the store's unique keys and find duplicate keys in the staged entries."""
    staged = read_table(spark, data_dir, "staged_vacancies")
    output = open_output_tables(spark, output_dir, "key-audit")
    return integrity.audit_keys(StoreTables.in_folder(spark, data_dir), staged, output)


def audit_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify the store's foreign keys and find staged roles and skills that are missing from the store."""
    staged = read_table(spark, data_dir, "staged_vacancies")
    output = open_output_tables(spark, output_dir, "foreign-key-audit")
    return integrity.audit_foreign_keys(
        StoreTables.in_folder(spark, data_dir), staged, output
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness and collection lag of each source's stored vacancies."""
    return health.compute_freshness(read_table(spark, data_dir, "vacancies"))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's payload keys and value types to detect schema drift, such as new or misspelled keys."""
    return payloads.profile_payload_keys(read_feed(spark, data_dir))


def search_raw_payloads(
    spark: SparkSession,
    data_dir: str,
    pattern: dict[str, Any] = PROMOTED_WITH_RELOCATION,
) -> DataFrame:
    """Return the stored vacancies whose raw JSON contains `pattern`."""
    return payloads.search(StoreTables.in_folder(spark, data_dir), pattern)


def unread_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable currencies, periods, amounts and timestamps per source, with the values stored instead."""
    return rule_effects.find_unparsed_values(read_feed(spark, data_dir))


def preview_feed_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values that the feed would change, clear or fill, to detect a source dropping a field."""
    return rule_effects.count_overwrites(
        StoreTables.in_folder(spark, data_dir), read_feed(spark, data_dir)
    )


def classification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored roles and seniority levels with those the built-in rules derive from the stored titles."""
    return rule_effects.compare_title_classifications(
        StoreTables.in_folder(spark, data_dir)
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers, such as annual amounts labeled as monthly or amounts entered in thousands."""
    return health.find_salary_outliers(StoreTables.in_folder(spark, data_dir))


def mart_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store and its marts are populated and ready for reporting."""
    return health.readiness(StoreTables.in_folder(spark, data_dir))
