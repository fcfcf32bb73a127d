"""Queries that backfill each streaming job from a data directory's feed or files into a new working directory."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from vacancylake.records.attributes import concat_skill_slugs
from vacancylake.schemas import VACANCY_KEY
from vacancylake.session import clone_session
from vacancylake.sources.scratch import new_scratch_path
from vacancylake.sources.tables import read_table
from vacancylake.sources.versioned import Snapshot, VersionedTables
from vacancylake.store.memory import APPLIED_RECORDS_TABLE, VacancyStateTable
from vacancylake.store.nested import nested_vacancies
from vacancylake.store.store import open_working_store
from vacancylake.streaming import loading, monitors
from vacancylake.streaming.replay import (
    DEFAULT_REPLAY_RATE,
    ReplayRate,
    replay_files,
    replay_records,
)

# Tasks pre-aggregate their records and there are few windows, so a few state stores suffice at any feed size.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def stream_load_store(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Stream the feed into the store and return its vacancies, each with its source `record_id`."""
    store = open_working_store(spark, data_dir)
    feed = read_table(spark, data_dir, "source_records")
    replay_records(
        feed, lambda stream: loading.start_upsert_stream(stream, store), pace
    )
    applied_records = VacancyStateTable(
        store.current(), APPLIED_RECORDS_TABLE
    ).recall_all()
    return (
        nested_vacancies(store.tables())
        .join(applied_records.drop("collected_at"), VACANCY_KEY, "left")
        .select(
            *VACANCY_KEY,
            "record_id",
            "role_code",
            "seniority_level",
            "title",
            "city",
            "collected_at",
            "is_active",
            "salary.salary_mid",
            concat_skill_slugs().alias("skill_slugs"),
        )
    )


def stream_file_drops(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Ingest files as they arrive in a folder and return ingestion counts per source and day."""
    tables = VersionedTables(spark, new_scratch_path(spark, "landing"))
    files = read_table(spark, data_dir, "source_files")
    replay_files(
        files,
        lambda inbox: loading.land_files(inbox, tables, max_files=pace.max_files),
        pace.deliveries,
    )
    return loading.summarize_daily_intake(tables.current())


def stream_skill_trend(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Compute monthly skill demand incrementally from the feed, retracting superseded records."""
    return _backfill(spark, data_dir, pace, monitors.keep_trend_current).read(
        monitors.TREND_TABLE
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Return each source's record volume and error rate over a 7-day sliding window."""
    snapshot = _backfill(
        clone_session(spark, _STATE_PARTITION_SETTINGS),
        data_dir,
        pace,
        monitors.watch_feed_health,
    )
    return replace(snapshot, spark=spark).read(monitors.FEED_HEALTH_TABLE)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Deduplicate the feed and count the remaining records and distinct titles per vacancy."""
    deduplicated = _backfill(spark, data_dir, pace, loading.drop_resends).read(
        loading.PASSED_RECORDS_TABLE
    )
    return deduplicated.groupBy(*VACANCY_KEY).agg(
        count("*").alias("passed_records"),
        count_distinct("title").alias("distinct_titles"),
    )


def stream_salary_changes(
    spark: SparkSession, data_dir: str, pace: ReplayRate = DEFAULT_REPLAY_RATE
) -> DataFrame:
    """Return one event for each change in a vacancy's advertised salary."""
    return _backfill(spark, data_dir, pace, monitors.report_pay_changes).read(
        monitors.SALARY_CHANGES_TABLE
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    pace: ReplayRate,
    start_query: Callable[[DataFrame, VersionedTables], StreamingQuery],
) -> Snapshot:
    tables = VersionedTables(spark, new_scratch_path(spark, "stream"))
    replay_records(
        read_table(spark, data_dir, "source_records"),
        lambda stream: start_query(stream, tables),
        pace,
    )
    return tables.current()
