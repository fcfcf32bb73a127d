"""Streaming jobs that incrementally maintain metrics: skill demand, feed health and salary changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from vacancylake.functions.numbers import share
from vacancylake.functions.times import vacancy_month
from vacancylake.marts.population import is_comparable_salary
from vacancylake.operators.groups import get_last_per_group
from vacancylake.operators.sequences import (
    with_range_segments,
    running_max,
    with_running_aggregates,
)
from vacancylake.records import attributes
from vacancylake.records.normalize import normalize
from vacancylake.records.validation import check, violates_constraints
from vacancylake.schemas import LOAD_ORDER, MONEY, SALARY_COLUMNS, VACANCY_KEY
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import spread
from vacancylake.sources.versioned import (
    Append,
    Change,
    Replace,
    Snapshot,
    VersionedTables,
)
from vacancylake.store.compaction import compact_folders
from vacancylake.store.memory import VacancyStateTable
from vacancylake.streaming.ordering import release_in_order
from vacancylake.streaming.runner import start

TREND_TABLE = "skill_trend"
FEED_HEALTH_TABLE = "feed_health"
SALARY_CHANGES_TABLE = "salary_changes"

_COUNTED_VACANCIES_TABLE = "counted_vacancies"
_TREND_COUNTS_TABLE = "trend_tallies"
_LATEST_SALARY_TABLE = "last_readings"

_TREND_GROUP_KEYS = ["month_start", "role_code", "seniority_level"]


def keep_trend_current(
    records: DataFrame, tables: VersionedTables, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly skill demand in `skill_trend`, based on each vacancy's latest loadable record.

    Each micro-batch adds the counts of its newer records and retracts those of the records they
    supersede, which avoids a full recomputation.
    """

    def process_micro_batch(
        micro_batch: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> dict[str, Change]:
        normalized = (
            normalize(spread(micro_batch))
            .filter("is_loadable")
            .withColumns(
                {"month_start": vacancy_month(), "slugs": col("skill_list.skill_slug")}
            )
            .select(*VACANCY_KEY, *LOAD_ORDER, *_TREND_GROUP_KEYS, "slugs")
        )
        latest = scratch.keep(get_last_per_group(normalized, VACANCY_KEY, LOAD_ORDER))
        vacancy_state = VacancyStateTable(snapshot, _COUNTED_VACANCIES_TABLE)
        updates = scratch.keep(vacancy_state.newer(latest))
        superseded = updates.filter(col("previous").isNotNull()).select("previous.*")
        deltas = _build_count_deltas(updates, 1).unionByName(
            _build_count_deltas(superseded, -1)
        )
        counts = (
            deltas.unionByName(snapshot.read_or_empty(_TREND_COUNTS_TABLE, deltas))
            .groupBy(*_TREND_GROUP_KEYS, "skill_slug")
            .agg(F.sum("vacancy_count").alias("vacancy_count"))
            .filter(col("vacancy_count") > 0)
        )
        trend_changes = {
            _TREND_COUNTS_TABLE: Replace(counts),
            TREND_TABLE: Replace(_with_shares(counts)),
        }
        return trend_changes | vacancy_state.remembering(updates.drop("previous"))

    return start(records, tables, "trend", process_micro_batch, trigger_interval)


def watch_feed_health(
    records: DataFrame, tables: VersionedTables, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each source's volume and error rate in `feed_health`, over a 7-day window that slides daily.

    There is no watermark, so late records are never dropped; the state is one row per source and day. Spark
    keeps one state store per shuffle partition, so read `records` in a session with few shuffle partitions.
    """
    windowed_metrics = (
        check(records)
        .groupBy("source_name", window("collected_at", "7 days", "1 day"))
        .agg(
            count("*").alias("total_records"),
            count_if(~col("is_valid")).alias("invalid_records"),
            count_if(~col("is_readable")).alias("unreadable_records"),
            count_if(violates_constraints()).alias("refused_records"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn(
            "error_share",
            share(col("invalid_records") + col("refused_records"), "total_records"),
        )
    )

    def process_micro_batch(
        micro_batch: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> dict[str, Change]:
        changed = scratch.keep(micro_batch)
        unchanged = snapshot.read_or_empty(FEED_HEALTH_TABLE, changed).join(
            changed, ["source_name", "window_start"], "left_anti"
        )
        return {FEED_HEALTH_TABLE: Replace(unchanged.unionByName(changed))}

    return start(
        windowed_metrics,
        tables,
        "health",
        process_micro_batch,
        trigger_interval,
        output_mode="update",
    )


def report_pay_changes(
    records: DataFrame, tables: VersionedTables, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append an event to `salary_changes` whenever a vacancy's comparable salary differs from its previous observation.

    `records` comes from `read_feed_stream` and is applied in `record_id` order regardless of micro-batch
    boundaries; a record that arrives too late to be reordered fails the query. A record collected before
    an earlier arrival for the same vacancy is stale and ignored. The latest observations are stored in a
    table rather than per-key streaming state, which would send all records of a hot key through one task.
    """

    def process_micro_batch(
        micro_batch: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> dict[str, Change]:
        ready, buffer_changes = release_in_order(
            scratch.keep(_extract_salary_observations(spread(micro_batch))),
            snapshot,
            scratch.keep,
        )
        if ready is None:
            return buffer_changes
        incoming = ready.filter("is_loadable").drop("is_loadable", "delivery")
        salary_state = VacancyStateTable(snapshot, _LATEST_SALARY_TABLE)
        # Include each vacancy's stored state as an extra record that sorts before the new ones.
        observations = incoming.unionByName(salary_state.recall(incoming))
        segmented = with_range_segments(
            observations, [*VACANCY_KEY, "record_id"], scratch.keep
        )
        with_max_collected_at = with_running_aggregates(
            segmented,
            VACANCY_KEY,
            ["record_id"],
            newest=running_max(col("collected_at")),
        )
        non_stale = scratch.keep(
            with_max_collected_at.filter(
                col("newest").isNull() | (col("collected_at") >= col("newest"))
            )
        )

        events = (
            with_running_aggregates(
                non_stale,
                VACANCY_KEY,
                ["record_id"],
                previous=running_max(_salary_observation()),
            )
            .withColumn("previous_mid", col("previous.salary_mid"))
            .select(
                "record_id", *VACANCY_KEY, "collected_at", "previous_mid", "salary_mid"
            )
            .filter(col("salary_mid") != col("previous_mid"))
            .withColumn(
                "mid_change", (col("salary_mid") - col("previous_mid")).cast(MONEY)
            )
        )
        latest = non_stale.groupBy(*VACANCY_KEY).agg(
            *(F.max(name).alias(name) for name in LOAD_ORDER),
            F.max(_salary_observation())["salary_mid"].alias("salary_mid")
        )
        return (
            {SALARY_CHANGES_TABLE: Append(events)}
            | salary_state.remembering(latest)
            | buffer_changes
        )

    return start(records, tables, "pay", process_micro_batch, trigger_interval)


def compact_tables(tables: VersionedTables) -> Snapshot:
    """Compact the folders written by micro-batches and drop superseded state rows. Run this between micro-batches."""
    return compact_folders(
        tables, memories=[_COUNTED_VACANCIES_TABLE, _LATEST_SALARY_TABLE]
    )


def _build_count_deltas(vacancies: DataFrame, sign: int) -> DataFrame:
    """Return a signed count row per vacancy and skill, plus one with a null slug that counts the vacancy itself."""
    slug = explode(array_append("slugs", lit(None))).alias("skill_slug")
    return vacancies.select(
        *_TREND_GROUP_KEYS, slug, lit(sign).cast("bigint").alias("vacancy_count")
    )


def _with_shares(counts: DataFrame) -> DataFrame:
    is_total = col("skill_slug").isNull()
    group_size = F.max(when(is_total, col("vacancy_count"))).over(
        Window.partitionBy(*_TREND_GROUP_KEYS)
    )
    return counts.withColumn(
        "vacancy_share", share("vacancy_count", group_size)
    ).filter(~is_total)


def _extract_salary_observations(records: DataFrame) -> DataFrame:
    """Return one row per record, with `salary_mid` set only if the salary is comparable."""
    salary = attributes.salary(col("bounds"))
    comparable_mid = when(
        is_comparable_salary(salary["currency_code"], salary["salary_period"]),
        salary["salary_mid"],
    )
    validated = check(records, SALARY_COLUMNS)
    return validated.select(
        *VACANCY_KEY,
        *LOAD_ORDER,
        comparable_mid.alias("salary_mid"),
        "is_loadable",
        "delivery"
    )


def _salary_observation() -> Column:
    """Build a salary struct that sorts by `record_id`, so `max` picks the latest; null if there is no salary."""
    return when(col("salary_mid").isNotNull(), struct("record_id", "salary_mid"))
