"""Purge old closed vacancies and cascade the delete to the rows that reference them."""

from datetime import datetime

from pyspark.sql.functions import col

from vacancylake.functions.times import timestamp_or_now
from vacancylake.schemas import VACANCY_ID_COLUMNS
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.store.state import StoreState
from vacancylake.store.store import Store


def purge_closed(store: Store, cutoff: datetime) -> StoreState:
    """Delete inactive vacancies collected before `cutoff` in a single commit. Roles and skills are retained.

    Deleting rewrites the store, which also compacts it. If no vacancies match, nothing is written.
    """
    base = store.current()
    stored = base.as_tables()
    is_expired = ~col("is_active") & (col("collected_at") < timestamp_or_now(cutoff))
    with ScratchSpace(store.spark) as scratch:
        expired_ids = scratch.keep(stored.vacancies.filter(is_expired).select("id"))
        if expired_ids.isEmpty():
            return base
        retained = {
            name: stored[name].join(expired_ids.toDF(key), key, "left_anti")
            for name, key in VACANCY_ID_COLUMNS.items()
        }
        return store.commit(store.prepare_rewrite(base, stored.replacing(**retained)))
