"""Ingests source files into the store, loading each file atomically."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from vacancylake.functions.times import timestamp_or_now
from vacancylake.plans.load import (
    DEFAULT_OPTIONS,
    QUARANTINE_LOG,
    LoadOptions,
    summarize_batches,
    build_log_append,
    read_commit_log_rows,
    plan_load,
)
from vacancylake.records.normalize import to_quarantine_records, normalize
from vacancylake.records.validation import is_known_source
from vacancylake.sources.files import read_files
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.store.store import Store
from vacancylake.vocabulary import KNOWN_SOURCES

FILE_LOG = "file_log"

FILE_COUNTS = [
    "total_records",
    "valid_records",
    "invalid_records",
    "loaded_records",
    "new_vacancies",
]


@dataclass(frozen=True)
class IngestReport:
    """Ingestion results: per-file status and counts in `files`, quarantined records and reasons in `set_aside`."""

    files: DataFrame
    set_aside: DataFrame


def ingest_files(
    store: Store,
    paths: Sequence[str],
    source_name: str = "manual",
    *,
    dry_run: bool = False,
    collected_at: datetime | None = None,
    json_lines: bool = False,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> IngestReport:
    """Load JSON, CSV or JSON Lines files from one source. `collected_at` defaults to the current time.

    A dry run performs the same validation and normalization but does not touch the store.
    """
    if source_name not in KNOWN_SOURCES:
        raise ValueError(
            f"unknown source {source_name!r}; expected one of {', '.join(KNOWN_SOURCES)}"
        )
    records = read_files(
        store.spark,
        dict.fromkeys(paths, source_name),
        timestamp_or_now(collected_at),
        json_lines,
    )
    return (
        preview_ingest(records, options)
        if dry_run
        else ingest(store.create(), records, options)
    )


def ingest(
    store: Store, raw_records: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> IngestReport:
    """Load the output of `formats.parse_file_records` in one commit. A failed file does not block the others."""
    base_state = store.current()
    with ScratchSpace(store.spark) as scratch:
        normalized_df = scratch.keep(normalize(raw_records, options.taxonomy))
        changes, batch_summary = plan_load(
            base_state, _records(normalized_df), scratch, options
        )
        changes[FILE_LOG] = build_log_append(
            base_state,
            _summarize_file_outcomes(normalized_df, batch_summary, options, "loaded"),
        )
        committed_state = store.commit(store.prepare(base_state, changes))
    return IngestReport(
        read_commit_log_rows(committed_state, FILE_LOG),
        read_commit_log_rows(committed_state, QUARANTINE_LOG),
    )


def preview_ingest(
    raw_records: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> IngestReport:
    """Build the `ingest` report without loading. Valid files get the status `loadable`, and loaded counts are zero."""
    normalized_df = normalize(raw_records, options.taxonomy)
    zero = lit(0).cast("bigint")
    batch_summary = summarize_batches(_records(normalized_df), options).withColumns(
        {"loaded_records": zero, "new_vacancies": zero}
    )
    quarantined_df = to_quarantine_records(
        _records(normalized_df).filter(~col("is_loadable"))
    )
    return IngestReport(
        _summarize_file_outcomes(raw_records, batch_summary, options, "loadable"),
        quarantined_df,
    )


def _records(df: DataFrame) -> DataFrame:
    return df.filter(col("record_no").isNotNull())


def _summarize_file_outcomes(
    df: DataFrame, batch_summary: DataFrame, options: LoadOptions, success_status: str
) -> DataFrame:
    file_error = when(is_known_source(), col("problem")).otherwise("unknown_source")
    files = df.select("batch_id", "file_name", file_error.alias("problem")).distinct()
    is_aborted = lit(options.whole_batches) & (col("refused_records") > 0)
    status = coalesce("problem", when(is_aborted, "aborted").otherwise(success_status))
    return files.join(batch_summary, "batch_id", "left").select(
        col("batch_id").alias("file_id"),
        "file_name",
        status.alias("status"),
        *(zeroifnull(name).alias(name) for name in FILE_COUNTS),
    )
