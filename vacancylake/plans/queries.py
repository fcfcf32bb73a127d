"""End-to-end jobs over the tables in a data directory.

The input tables are never modified. Each job operates on the store in `store_dir` or writes to `output_dir`,
defaulting to a new working directory.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_if,
    lit,
    struct,
    zeroifnull,
)

from vacancylake import marts
from vacancylake.concurrency import run_concurrently
from vacancylake.functions.times import timestamp_or_now
from vacancylake.marts.population import COHORT_SKILL_CODE_COLUMNS, get_all_vacancies
from vacancylake.operators.counts import union_all
from vacancylake.plans import ingest, load
from vacancylake.plans.reclassify import reclassify
from vacancylake.quality.queries import PROMOTED_WITH_RELOCATION
from vacancylake.records.attributes import concat_skill_slugs
from vacancylake.schemas import STORE_SCHEMAS, VACANCY_KEY
from vacancylake.session import clone_session
from vacancylake.sources.files import read_files
from vacancylake.sources.filesystem import escape_glob
from vacancylake.sources.formats import parse_file_records
from vacancylake.sources.inbox import unpack_source_files
from vacancylake.sources.json_lines import unpack_lines
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables, read_feed, read_table
from vacancylake.store.catalog import generate_database_name
from vacancylake.store.compaction import compact, compute_monthly_control_totals
from vacancylake.store.export import export_records, list_exported_sources
from vacancylake.store.nested import counted_vacancies, nested_vacancies
from vacancylake.store.staged import insert_if_absent
from vacancylake.store.store import Store, open_working_store

LOAD_TIME = datetime(2026, 10, 1, tzinfo=UTC)
FIRST_RUN_UNTIL = datetime(2026, 8, 15, tzinfo=UTC)


def ingest_source_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each JSON and CSV source file atomically and return a per-file report."""
    files = unpack_source_files(read_table(spark, data_dir, "source_files"))
    return ingest.ingest(
        open_working_store(spark, data_dir, store_dir), parse_file_records(files)
    ).files.drop("file_name")


def load_feed_into_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the store, skipping batches that violate a constraint, and return all stored vacancies."""
    state = load.load(
        open_working_store(spark, data_dir, store_dir), read_feed(spark, data_dir)
    )
    return nested_vacancies(state.as_tables()).select(
        *VACANCY_KEY, *_vacancy_summary_columns()
    )


def ingest_json_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each JSON Lines file atomically and return every vacancy with the source line of its current version."""
    store = open_working_store(spark, data_dir, store_dir)
    ingest.ingest(
        store,
        unpack_lines(read_table(spark, data_dir, "bulk_files")),
        load.LoadOptions(log_vacancies=True),
    )
    state = store.current()
    vacancy_log = load.read_commit_log_rows(state, load.VACANCY_LOG)
    return (
        nested_vacancies(state.as_tables())
        .join(vacancy_log, "vacancy_id", "left")
        .select(
            *VACANCY_KEY,
            "record_id.file_id",
            col("record_id.record_no").alias("line_no"),
            zeroifnull("record_count").alias("record_count"),
            *_vacancy_summary_columns(),
        )
    )


def restore_from_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    collected_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Export the stored vacancies, load the export into a new store, and count the skill links lost per vacancy."""
    original = StoreTables.in_folder(spark, data_dir)
    store = open_working_store(spark, None, store_dir)
    export = export_records(
        original, open_output_tables(spark, output_dir, "export"), role_hints=False
    )
    sources = {
        escape_glob(folder): source
        for folder, source in list_exported_sources(export).items()
    }
    ingest.ingest(store, read_files(spark, sources, timestamp_or_now(collected_at)))

    original_skills = nested_vacancies(original).select(
        *VACANCY_KEY, col("skill_list.skill_slug").alias("old_slugs")
    )
    return (
        nested_vacancies(store.tables())
        .join(original_skills, VACANCY_KEY, "left")
        .select(
            *VACANCY_KEY,
            "title",
            "company_name",
            "description_text",
            "city",
            "country",
            "vacancy_url",
            "role_code",
            "seniority_level",
            "published_at",
            "is_active",
            *(
                f"salary.{name}"
                for name in (
                    "salary_from",
                    "salary_to",
                    "currency_code",
                    "salary_period",
                )
            ),
            concat_skill_slugs(is_required=True).alias("required_skills"),
            concat_skill_slugs(is_required=False).alias("optional_skills"),
            zeroifnull(array_size(array_except("old_slugs", "skill_list.skill_slug")))
            .cast("bigint")
            .alias("lost_links"),
        )
    )


def dry_run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each batch of the feed would load, without writing anything."""
    return load.dry_run(read_feed(spark, data_dir))


def load_and_rank_skills(
    spark: SparkSession, data_dir: str, rank_limit: int = 10
) -> DataFrame:
    """Load the feed into a new store and return the top skills for each role and seniority level."""
    state = load.load(open_working_store(spark, None), read_feed(spark, data_dir))
    return marts.top_skills(state.as_tables()).filter(col("skill_rank") <= rank_limit)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Simulate failure recovery: commit the early batches, interrupt a run before its commit, and restart it.

    Returns the per-source row counts visible to readers after the interruption and after the restart.
    """
    feed = read_feed(spark, data_dir)
    batches = (
        read_table(spark, data_dir, "source_records")
        .groupBy("batch_id")
        .agg(F.max("collected_at").alias("end"))
    )
    early_batches = materialize(
        batches.filter(col("end") < lit(first_run_until)).select("batch_id"),
        "early-batches",
    )

    store = open_working_store(spark, data_dir)
    store.commit(
        load.prepare_pending_load(
            store, feed.join(early_batches, "batch_id", "left_semi")
        )
    )

    # This run writes all its files but never commits. The restarted run relies only on the on-disk state.
    load.prepare_pending_load(store, feed)
    restarted_store = Store(spark, store.folder)
    counts_after_stop = _count_vacancies_by_source(
        restarted_store.tables(), "after_stop"
    )

    restarted_store.commit(load.prepare_pending_load(restarted_store, feed))
    return counts_after_stop.unionByName(
        _count_vacancies_by_source(restarted_store.tables(), "after_restart")
    )


def reload_with_new_rules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reclassify the stored raw payloads using `taxonomy_rules` and flag the vacancies whose cohort changed."""
    store = open_working_store(spark, data_dir, store_dir)
    cohort = struct("role_id", "seniority_level")
    old_cohorts = get_all_vacancies(store.tables()).select(
        "vacancy_id", cohort.alias("old_cohort")
    )
    reclassified_tables = reclassify(
        store, read_table(spark, data_dir, "taxonomy_rules")
    ).as_tables()
    return (
        nested_vacancies(reclassified_tables)
        .filter(col("parser_version").isNotNull())
        .join(old_cohorts, "vacancy_id")
        .select(
            "vacancy_id",
            "role_code",
            "seniority_level",
            concat_skill_slugs(is_required=True).alias("required_skills"),
            concat_skill_slugs(is_required=False).alias("optional_skills"),
            (cohort != col("old_cohort")).alias("cohort_changed"),
        )
    )


def compact_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pattern: dict[str, Any] = PROMOTED_WITH_RELOCATION,
) -> DataFrame:
    """Load the feed month by month, compact and vacuum the store, and return monthly control totals."""
    store = open_working_store(spark, data_dir, store_dir)
    load.load_by_month(store, read_table(spark, data_dir, "source_records"))
    compact(store)
    store.free_space()
    return compute_monthly_control_totals(store.tables(), pattern)


def _count_vacancies_by_source(tables: StoreTables, stage: str) -> DataFrame:
    return (
        counted_vacancies(tables)
        .groupBy(lit(stage).alias("stage"), "source_name")
        .agg(
            count("*").alias("vacancy_count"),
            count_if("is_active").alias("active_count"),
            count("salary").alias("salary_count"),
            F.sum("link_count").alias("link_count"),
            count("parser_version").alias("raw_count"),
        )
    )


def _vacancy_summary_columns() -> list[Column | str]:
    """Return the columns that load jobs report for each nested vacancy."""
    base_columns = [
        "role_code",
        "seniority_level",
        "title",
        "company_name",
        "city",
        "collected_at",
        "is_active",
    ]
    return [
        *base_columns,
        "salary.salary_mid",
        concat_skill_slugs().alias("skill_slugs"),
        "parser_version",
    ]
