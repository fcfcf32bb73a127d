"""Loads a feed of raw records into the store.

A load parses every record once, into a scratch table. The six core tables, the quarantined records
and the batch log are then written together and become visible in one atomic commit.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, lit, shiftright, trunc, when

from vacancylake.functions.times import timestamp_or_now, is_during_month, utc_day
from vacancylake.records.normalize import to_quarantine_records, normalize
from vacancylake.records.validation import (
    check,
    is_known_source,
    violates_constraints,
    verdict_counts,
)
from vacancylake.schemas import LOAD_ORDER, VACANCY_KEY
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import repartition_evenly
from vacancylake.sources.versioned import Append, Change
from vacancylake.store.memory import APPLIED_RECORDS_TABLE, VacancyStateTable
from vacancylake.store.merge import Merge
from vacancylake.store.state import StoreState
from vacancylake.store.store import Store
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Audit logs maintained alongside the six core tables. `store_version` identifies the commit that wrote each row.
BATCH_LOG = "batch_log"
VACANCY_LOG = "vacancy_log"
QUARANTINE_LOG = "set_aside_records"

# Join records to batch metadata in slices of 2 ** 14 to spread a large batch across tasks and avoid skew.
_BATCH_SLICE_KEYS = ["batch_id", "batch_slice"]
_SLICE_BITS = 14


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how records are loaded.

    whole_batches: reject the whole batch if a record violates a constraint; otherwise quarantine only that record.
    newest_wins: track the record applied to each vacancy, so that older, late-arriving records are ignored.
    log_vacancies: log each loaded vacancy with its winning `record_id` and its `record_count`.
    load_time: timestamp for inserted and updated rows; defaults to the start of the load.
    """

    whole_batches: bool = True
    newest_wins: bool = False
    log_vacancies: bool = False
    load_time: datetime | None = None
    taxonomy: Taxonomy = DEFAULT_TAXONOMY


DEFAULT_OPTIONS = LoadOptions()


def load(
    store: Store, records: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> StoreState:
    """Validate, normalize and merge `records`, which must have the `source_records` schema."""
    return store.commit(prepare_load(store, store.current(), records, options))


def load_by_month(
    store: Store, feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Backfill from a stored feed with one commit per UTC month of `collected_at`, oldest first."""
    for (month,) in sorted(
        feed.select(trunc(utc_day("collected_at"), "month")).distinct().collect()
    ):
        load(
            store,
            repartition_evenly(feed.filter(is_during_month("collected_at", month))),
            options,
        )


def prepare_load(
    store: Store,
    base_state: StoreState,
    records: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> StoreState:
    """Stage all writes needed to load `records` on top of `base_state`, without committing."""
    with ScratchSpace(store.spark) as scratch:
        normalized_df = scratch.keep(normalize(records, options.taxonomy))
        changes, batch_summary = plan_load(base_state, normalized_df, scratch, options)
        return store.prepare(
            base_state,
            changes | {BATCH_LOG: build_log_append(base_state, batch_summary)},
        )


def prepare_pending_load(
    store: Store, feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> StoreState:
    """Run `prepare_load` on the batches of `feed` that are not yet in the batch log.

    A job restarts by replaying the whole feed. Regardless of interruptions or batch arrival
    order, the resulting vacancies are the same as after a single load of all batches.
    """
    base_state = store.current()
    with ScratchSpace(store.spark) as scratch:
        if BATCH_LOG in base_state.tables:
            feed_slices = _with_batch_slice(feed).select(*_BATCH_SLICE_KEYS).distinct()
            pending_slices = scratch.keep(
                feed_slices.join(base_state.read(BATCH_LOG), "batch_id", "left_anti")
            )
            feed = (
                _with_batch_slice(feed)
                .join(pending_slices, _BATCH_SLICE_KEYS, "left_semi")
                .select(*feed.columns)
            )
        return prepare_load(
            store,
            base_state,
            repartition_evenly(feed),
            replace(options, newest_wins=True),
        )


def dry_run(records: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Report how many records each batch would load, without writing anything."""
    batch_summary = summarize_batches(check(records), options).withColumnRenamed(
        "loaded_records", "would_load"
    )
    return batch_summary.select(
        *batch_summary.columns[:-1],
        lit(0).cast("bigint").alias("loaded_records"),
        "would_load"
    )


def summarize_batches(checked: DataFrame, options: LoadOptions) -> DataFrame:
    """Count each batch's records by validation result, and how many a load accepts. Counts include duplicates."""
    loaded_count = col("valid_records") - col("refused_records")
    if options.whole_batches:
        loaded_count = when(col("refused_records") == 0, loaded_count).otherwise(0)
    batch_counts = checked.groupBy(
        "batch_id", "source_name", is_known_source().alias("source_known")
    ).agg(*verdict_counts())
    return batch_counts.withColumn("loaded_records", loaded_count)


def plan_load(
    base_state: StoreState,
    normalized_df: DataFrame,
    scratch: ScratchSpace,
    options: LoadOptions,
) -> tuple[dict[str, Change], DataFrame]:
    """Return the changes to apply to `base_state` and a per-batch summary. `normalized_df` must be materialized."""
    loadable_df = _with_batch_slice(normalized_df).filter("is_loadable")
    quarantined_df = normalized_df.filter(~col("is_loadable"))
    rejected_slices = None
    if options.whole_batches:
        rejected_slices = scratch.keep(_find_rejected_batch_slices(normalized_df))
        quarantined_df = quarantined_df.unionByName(
            loadable_df.join(rejected_slices, _BATCH_SLICE_KEYS, "left_semi").drop(
                "batch_slice"
            )
        )

    applied_records = (
        VacancyStateTable(base_state, APPLIED_RECORDS_TABLE)
        if options.newest_wins
        else None
    )
    load_time = timestamp_or_now(options.load_time)
    merge = Merge(
        base_state.as_tables(),
        loadable_df,
        scratch.keep,
        load_time,
        options.taxonomy,
        rejected_slices,
        applied_records,
    )
    changes = merge.changes(base_state) | {
        QUARANTINE_LOG: build_log_append(
            base_state, to_quarantine_records(quarantined_df)
        )
    }
    if applied_records:
        changes |= applied_records.remembering(
            merge.targets.select(*VACANCY_KEY, *LOAD_ORDER)
        )
    if options.log_vacancies:
        changes[VACANCY_LOG] = build_log_append(
            base_state, merge.targets.select("vacancy_id", "record_id", "record_count")
        )

    by_first_batch = merge.targets.groupBy(col("first_batch_id").alias("batch_id"))
    new_vacancy_counts = by_first_batch.agg(count_if("is_new").alias("new_vacancies"))
    return changes, summarize_batches(normalized_df, options).join(
        new_vacancy_counts, "batch_id", "left"
    ).fillna(0, ["new_vacancies"])


def build_log_append(base_state: StoreState, df: DataFrame) -> Append:
    """Build an append of `df` to a log table, tagged with the store version that follows `base_state`."""
    return Append(df.withColumn("store_version", lit(base_state.next_version)))


def read_commit_log_rows(snapshot: StoreState, log_table: str) -> DataFrame:
    """Return the rows appended to `log_table` by the commit that produced `snapshot`."""
    return (
        snapshot.read(log_table)
        .filter(col("store_version") == snapshot.version)
        .drop("store_version")
    )


def _with_batch_slice(records: DataFrame) -> DataFrame:
    return records.withColumn("batch_slice", shiftright("record_no", _SLICE_BITS))


def _find_rejected_batch_slices(normalized_df: DataFrame) -> DataFrame:
    """Return all slices of the batches that contain a constraint violation."""
    slices = (
        _with_batch_slice(normalized_df)
        .groupBy(*_BATCH_SLICE_KEYS)
        .agg(bool_or(violates_constraints()).alias("has_refused"))
    )
    is_batch_rejected = bool_or("has_refused").over(Window.partitionBy("batch_id"))
    return (
        slices.withColumn("is_spoilt", is_batch_rejected)
        .filter("is_spoilt")
        .select(*_BATCH_SLICE_KEYS)
    )
