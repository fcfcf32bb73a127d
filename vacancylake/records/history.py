"""Latest-record deduplication, version history and exact duplicate detection for vacancy records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    unhex,
    when,
)

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.functions.documents import (
    allow_repeated_keys,
    canonical_json,
    checksum,
)
from vacancylake.operators.groups import get_last_per_group, with_group_totals
from vacancylake.operators.sequences import (
    with_range_segments,
    running_max,
    running_sum,
    with_running_aggregates,
)
from vacancylake.records.validation import validate
from vacancylake.schemas import LOAD_ORDER, VACANCY_KEY
from vacancylake.sources.scratch import materialize


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each vacancy's latest valid record by load order, with its record count and first collection time."""
    valid_df = (
        validate(records)
        .filter("is_valid")
        .select(*VACANCY_KEY, "record_id", "batch_id", "collected_at", "payload")
    )
    return get_last_per_group(
        valid_df,
        VACANCY_KEY,
        LOAD_ORDER,
        count("*").alias("record_count"),
        F.min("collected_at").alias("first_collected_at"),
    )


def fingerprints(records: DataFrame) -> DataFrame:
    """Return each JSON object's canonical form and checksum, with the first record ID and count for that checksum."""
    allow_repeated_keys(records.sparkSession)
    canonical_df = (
        records.select(
            "record_id",
            with_pushdown_barrier(canonical_json(col("payload"))).alias(
                "canonical_payload"
            ),
        )
        .filter(col("canonical_payload").isNotNull())
        .withColumn("checksum", checksum(col("canonical_payload")))
    )
    canonical_df = materialize(canonical_df, "fingerprints")
    counts_df = with_group_totals(
        canonical_df.select("record_id", "checksum"),
        ["checksum"],
        "record_id",
        first_record_id=(F.min("record_id"), F.min),
        copies=(count("*"), F.sum),
    )
    # Join back only the duplicates, so payloads are not shuffled when duplicates are few.
    duplicates_df = materialize(
        counts_df.filter(col("copies") > 1).drop("checksum"), "resends"
    )
    return canonical_df.join(duplicates_df, "record_id", "left").withColumns(
        {
            "first_record_id": coalesce("first_record_id", "record_id"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row and validity interval per run of consecutive identical payloads of a vacancy.

    Only keys and checksums are shuffled, and skewed vacancy keys are split across tasks.
    """
    materializer = partial(materialize, label="versions")
    digests_df = materializer(
        validate(records)
        .filter("is_valid")
        .select(
            *VACANCY_KEY,
            *LOAD_ORDER,
            unhex(checksum(canonical_json(col("payload")))).alias("digest")
        )
    )
    segmented_df = with_range_segments(
        digests_df, [*VACANCY_KEY, *LOAD_ORDER], materializer
    )
    change_flags_df = with_running_aggregates(
        segmented_df,
        VACANCY_KEY,
        LOAD_ORDER,
        previous=running_max(struct(*LOAD_ORDER, "digest")),
    ).withColumn(
        "opens", (~col("digest").eqNullSafe(col("previous.digest"))).cast("int")
    )
    numbered_df = with_running_aggregates(
        change_flags_df, VACANCY_KEY, LOAD_ORDER, opened=running_sum(col("opens"))
    )

    # A record that starts a version also ends the previous one, so explode it into both groups.
    record_version = col("opened") + col("opens")
    is_in_version = col("version_no") == record_version
    return (
        numbered_df.withColumn(
            "version_no", explode(sequence(greatest("opened", lit(1)), record_version))
        )
        .groupBy(*VACANCY_KEY, "version_no")
        .agg(
            F.min(when(is_in_version & (col("opens") == 1), col("record_id"))).alias(
                "record_id"
            ),
            F.min("collected_at").alias("valid_from"),
            F.min(when(~is_in_version, col("collected_at"))).alias("valid_to"),
            count_if(is_in_version).alias("record_count"),
        )
    )
