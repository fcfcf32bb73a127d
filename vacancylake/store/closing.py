"""Close vacancies that no longer appear in any source. Loads only ever mark vacancies as active."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from vacancylake.functions.columns import first_label
from vacancylake.functions.times import timestamp_or_now
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.records.validation import validate
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.scratch import materialize
from vacancylake.store.store import Store


def close_unseen(
    store: Store, records: DataFrame, cutoff: datetime, run_time: datetime | None = None
) -> DataFrame:
    """Deactivate open vacancies last seen before `cutoff`, in one commit.

    A vacancy's last-seen time is the latest `collected_at` of its stored row and any valid `records` with its key,
    whether or not they are loadable. No records are loaded. Returns each vacancy's `id`, `last_seen_at` and
    `outcome`: already_closed, closed or open.
    """
    base = store.current()
    vacancies = base.read("vacancies")
    last_sent = (
        validate(records)
        .filter("is_valid")
        .groupBy(*VACANCY_KEY)
        .agg(F.max("collected_at").alias("sent_at"))
    )
    last_seen = greatest("collected_at", "sent_at")
    outcome = first_label(
        {
            "already_closed": ~col("is_active"),
            "closed": last_seen < timestamp_or_now(cutoff),
        },
        "open",
    )
    joined = vacancies.join(last_sent, VACANCY_KEY, "left")
    outcomes = materialize(
        joined.select("id", last_seen.alias("last_seen_at"), outcome.alias("outcome")),
        "sightings",
    )

    stale_ids = outcomes.filter(col("outcome") == "closed").select("id")
    closed_vacancies = filter_by_keys(vacancies, stale_ids).withColumns(
        {"is_active": lit(False), "updated_at": timestamp_or_now(run_time)}
    )
    store.commit(store.prepare(base, base.revised({"vacancies": closed_vacancies})))
    return outcomes
