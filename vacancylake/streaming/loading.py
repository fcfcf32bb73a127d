"""Streaming ingestion jobs: upsert into the store, append to a landing table, or deduplicate resent records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from vacancylake.functions.documents import (
    allow_repeated_keys,
    canonical_json,
    checksum,
)
from vacancylake.functions.times import utc_day
from vacancylake.operators.groups import get_first_per_group
from vacancylake.plans.load import (
    DEFAULT_OPTIONS,
    QUARANTINE_LOG,
    LoadOptions,
    plan_load,
)
from vacancylake.records.fields import cleaned_field
from vacancylake.records.normalize import to_quarantine_records, normalize
from vacancylake.records.validation import violates_constraints, validate
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.formats import parse_file_records
from vacancylake.sources.inbox import FILES_PER_INCREMENT, Inbox
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import create_small_table, spread
from vacancylake.sources.versioned import Append, Change, Snapshot, VersionedTables
from vacancylake.store.store import Store
from vacancylake.streaming.runner import start

LANDED_RECORDS_TABLE = "landed_records"
INTAKE_LOG_TABLE = "intake_log"
PASSED_RECORDS_TABLE = "passed_records"

_INTAKE_COUNTS = [
    "total_records",
    "invalid_records",
    "refused_records",
    "landed_records",
]


def start_upsert_stream(
    records: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Upsert each micro-batch of a record stream into the store.

    A source batch may span micro-batches, so records that violate constraints are quarantined
    individually. Each vacancy keeps its latest record, even if older records arrive late.
    """
    options = replace(options, whole_batches=False, newest_wins=True)
    allow_repeated_keys(store.spark)

    def process_micro_batch(
        micro_batch: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> dict[str, Change]:
        changes, _ = plan_load(
            snapshot,
            scratch.keep(normalize(spread(micro_batch), options.taxonomy)),
            scratch,
            options,
        )
        return changes

    return start(records, store.create(), "load", process_micro_batch, trigger_interval)


def land_files(
    inbox: Inbox,
    tables: VersionedTables,
    trigger_interval: str | None = None,
    max_files: int | None = FILES_PER_INCREMENT,
) -> StreamingQuery:
    """Normalize the records of each delivered file and append the loadable ones to `landed_records`.

    The remaining records are quarantined in `set_aside_records`, and every file gets a row in `intake_log`.
    """

    def process_micro_batch(
        micro_batch: DataFrame, _: Snapshot, scratch: ScratchSpace
    ) -> dict[str, Change]:
        normalized = scratch.keep(
            normalize(parse_file_records(inbox.describe(micro_batch)))
        )
        is_record = col("record_no").isNotNull()
        file_id = col("batch_id").alias("file_id")
        intake_log = normalized.groupBy(
            file_id, "file_name", "source_name", "collected_at", "problem"
        ).agg(
            count_if(is_record).alias("total_records"),
            count_if(is_record & ~col("is_valid")).alias("invalid_records"),
            count_if(violates_constraints()).alias("refused_records"),
            count_if("is_loadable").alias("landed_records"),
        )
        landed = normalized.filter("is_loadable").drop(
            "problem", "is_valid", "is_loadable", "message", "broken_rules"
        )
        return {
            LANDED_RECORDS_TABLE: Append(landed),
            QUARANTINE_LOG: Append(
                to_quarantine_records(
                    normalized.filter(is_record & ~col("is_loadable"))
                )
            ),
            INTAKE_LOG_TABLE: Append(intake_log),
        }

    return start(
        inbox.watch(max_files), tables, "files", process_micro_batch, trigger_interval
    )


def summarize_daily_intake(landing: Snapshot) -> DataFrame:
    """Count the files and records ingested by `land_files`, if any, per source and UTC collection date."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in _INTAKE_COUNTS)
    empty_log = create_small_table(
        landing.spark,
        [],
        f"source_name string, collected_at timestamp, problem string, {count_columns_ddl}",
    )
    return (
        landing.read_or_empty(INTAKE_LOG_TABLE, empty_log)
        .groupBy("source_name", utc_day("collected_at").alias("collected_day"))
        .agg(
            count("*").alias("file_count"),
            count("problem").alias("failed_files"),
            *(F.sum(name).alias(name) for name in _INTAKE_COUNTS),
        )
    )


def drop_resends(
    records: DataFrame, tables: VersionedTables, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate by vacancy key and payload checksum, appending the first valid record of each to `passed_records`."""
    allow_repeated_keys(tables.spark)

    def process_micro_batch(
        micro_batch: DataFrame, snapshot: Snapshot, _: ScratchSpace
    ) -> dict[str, Change]:
        return {
            PASSED_RECORDS_TABLE: Append(
                deduplicate_new_records(micro_batch.drop("delivery"), snapshot)
            )
        }

    return start(records, tables, "resends", process_micro_batch, trigger_interval)


def deduplicate_new_records(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the first valid record for each vacancy key and payload checksum not already in `snapshot`.

    Each task deduplicates locally before the single payload shuffle, which the anti-join reuses.
    The checksums in `passed_records` are the only deduplication state.
    """
    dedup_keys = [*VACANCY_KEY, "checksum"]
    valid = (
        validate(records)
        .filter("is_valid")
        .select(
            *records.columns,
            "source_vacancy_id",
            cleaned_field("title").alias("title"),
            checksum(canonical_json(col("payload"))).alias("checksum"),
        )
    )
    existing_keys = snapshot.read_or_empty(PASSED_RECORDS_TABLE, valid).select(
        *dedup_keys
    )
    return (
        get_first_per_group(valid, dedup_keys, ["record_id"])
        .join(existing_keys, dedup_keys, "left_anti")
        .select(*valid.columns)
    )
