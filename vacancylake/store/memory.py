"""Per-vacancy state that a job persists between loads or incremental runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from vacancylake.operators.groups import get_last_per_group
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.schemas import LOAD_ORDER, VACANCY_KEY
from vacancylake.sources.versioned import Append, Change, Snapshot

# The store's own state table, tracking the record each vacancy was last loaded from.
APPLIED_RECORDS_TABLE = "applied_records"


@dataclass(frozen=True)
class VacancyStateTable:
    """The state table `name` in snapshot `base`. A vacancy's latest row in load order is its current state.

    Updates are appended, so small batches require no rewrite. `store.compaction` drops superseded rows.
    """

    base: Snapshot
    name: str

    def recall(self, updates: DataFrame) -> DataFrame:
        """Return the latest stored row, if any, for each vacancy in `updates`, which must have the table's schema."""
        return self._recall(updates, updates.select(*VACANCY_KEY).distinct())

    def recall_all(self) -> DataFrame:
        """Return the latest stored row for every vacancy."""
        return get_last_per_group(self.base.read(self.name), VACANCY_KEY, LOAD_ORDER)

    def newer(self, updates: DataFrame) -> DataFrame:
        """Return the `updates` that are new or newer than the stored row, which is added as `previous`.

        `updates` must be materialized and have one row per vacancy.
        """
        state_df = self._recall(updates, updates.select(*VACANCY_KEY))
        previous = struct(
            *(name for name in state_df.columns if name not in VACANCY_KEY)
        ).alias("previous")
        is_newer = struct(*LOAD_ORDER) > struct(
            *(col("previous")[name].alias(name) for name in LOAD_ORDER)
        )
        joined = updates.join(
            state_df.select(*VACANCY_KEY, previous), VACANCY_KEY, "left"
        )
        return joined.filter(col("previous").isNull() | is_newer)

    def remembering(self, updates: DataFrame) -> dict[str, Change]:
        """Build the change that appends `updates`. Each row must be newer than its vacancy's stored state."""
        return {self.name: Append(updates)}

    def _recall(self, updates: DataFrame, keys: DataFrame) -> DataFrame:
        return get_last_per_group(
            filter_by_keys(self.base.read_or_empty(self.name, updates), keys),
            VACANCY_KEY,
            LOAD_ORDER,
        )
