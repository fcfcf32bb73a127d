"""Compute the upsert of a set of loadable records into each store table.

The result is equivalent to applying the records sequentially in load order: the latest record for a
vacancy fully replaces it, including its salary, skill links and raw row. Deduplication and ID assignment
use only key columns. Each table then joins just the columns it needs from the latest records, so large
text columns are shuffled once. Only stored rows that match the incoming keys are shuffled.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from vacancylake.concurrency import run_concurrently
from vacancylake.functions.documents import canonical_json, checksum
from vacancylake.operators import Materializer
from vacancylake.operators.groups import get_last_per_group
from vacancylake.operators.ids import assign_surrogate_ids
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.schemas import (
    LOAD_ORDER,
    POSTING_COLUMNS,
    SALARY_COLUMNS,
    VACANCY_ID_COLUMNS,
    VACANCY_KEY,
)
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Change, Replace
from vacancylake.store.dimensions import ROLES, SKILLS
from vacancylake.store.memory import VacancyStateTable
from vacancylake.store.state import StoreState
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from vacancylake.vocabulary import HTTP_STATUS, PARSER_VERSION


@dataclass(frozen=True, eq=False)
class Merge:
    """An upsert of normalized, loadable `records` into the `stored` tables.

    `records` is read several times and should be materialized; `keep` materializes intermediate
    results. Records that match a row of `dropped` are excluded. If `applied` tracks the last record
    loaded for each vacancy, records that are not newer than it are ignored.
    """

    stored: StoreTables
    records: DataFrame
    keep: Materializer
    load_time: Column
    taxonomy: Taxonomy = DEFAULT_TAXONOMY
    dropped: DataFrame | None = None
    applied: VacancyStateTable | None = None

    def changes(self, base: StoreState) -> dict[str, Change]:
        """Return the per-table changes that apply this merge to `base`, the snapshot behind `stored`."""
        materialized = run_concurrently(
            self.records.sparkSession,
            {
                "targets": lambda: self.targets,
                ROLES.table: lambda: self.roles,
                SKILLS.table: lambda: self.skills,
            },
        )
        rows_by_table = {
            "vacancies": self.vacancies(),
            "salary_info": self.salaries(),
            "vacancy_skills": self.links(),
            "raw_source_metadata": self.raw_rows(),
        }
        return base.revised(rows_by_table) | {
            name: Replace(materialized[name].drop("outcome"))
            for name in (ROLES.table, SKILLS.table)
        }

    def whole_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Return the stored table `name` with the reloaded vacancies' rows removed and `rows` appended."""
        table = self.stored[name]
        key = VACANCY_ID_COLUMNS[name]
        return (
            table.join(self._reloaded().toDF(key), key, "left_anti")
            .select(*table.columns)
            .unionByName(rows)
        )

    @cached_property
    def targets(self) -> DataFrame:
        """One row per vacancy to upsert, with its key, `vacancy_id`, latest load order, `record_count` and `is_new`."""
        has_salary = col("salary").isNotNull().alias("has_salary")
        latest = get_last_per_group(
            self._taken().select(*VACANCY_KEY, *LOAD_ORDER, "batch_id", has_salary),
            VACANCY_KEY,
            LOAD_ORDER,
            min_by("batch_id", struct(*LOAD_ORDER)).alias("first_batch_id"),
            bool_and("has_salary").alias("always_had_salary"),
            count("*").alias("record_count"),
        )
        latest = self.keep(latest)
        to_upsert = (
            latest
            if self.applied is None
            else self.applied.newer(latest).drop("previous")
        )
        return self.keep(
            with_vacancy_ids(to_upsert, self.stored, "created_at", among=latest)
        )

    @cached_property
    def roles(self) -> DataFrame:
        """The merged role dimension with each row's `outcome`. Includes roles from superseded records."""
        incoming_roles = ROLES.describe(
            self._taken(), (*self.taxonomy.roles, self.taxonomy.fallback_role)
        )
        return self.keep(
            ROLES.merge(self.stored, incoming_roles, self.load_time, overwrite=True)
        )

    @cached_property
    def skills(self) -> DataFrame:
        """The merged skill dimension with each row's `outcome`."""
        incoming_skills = SKILLS.describe(
            self._taken().select(inline("skill_list")), self.taxonomy.skills
        )
        return self.keep(
            SKILLS.merge(self.stored, incoming_skills, self.load_time, overwrite=True)
        )

    def vacancies(self) -> DataFrame:
        """Build the vacancy rows. All columns except `id` and `created_at` are overwritten, even by nulls."""
        return ROLES.resolve(
            self._winners(self.targets, "created_at"), self.roles
        ).select(
            col("vacancy_id").alias("id"),
            *VACANCY_KEY,
            "role_id",
            *POSTING_COLUMNS,
            lit(True).alias("is_active"),
            self._created_at("created_at"),
            self.load_time.alias("updated_at"),
        )

    def salaries(self) -> DataFrame:
        """Build the salary rows. Updates preserve the comment; a record with no salary deletes both row and comment."""
        targets = self._with_stored(
            "salary_info", struct("salary_comment", "created_at").alias("kept")
        )
        latest_records = self._winners(targets, "always_had_salary", "kept")
        preserved_fields = when(col("always_had_salary"), col("kept"))
        return latest_records.filter(col("salary").isNotNull()).select(
            "vacancy_id",
            *(f"salary.{name}" for name in SALARY_COLUMNS),
            preserved_fields["salary_comment"].alias("salary_comment"),
            self._created_at(preserved_fields["created_at"]),
        )

    def links(self) -> DataFrame:
        """Build skill links that replace all of a reloaded vacancy's links, even to skills outside the taxonomy."""
        exploded_skills = self._winners(self.targets).select(
            "vacancy_id", inline("skill_list")
        )
        return SKILLS.resolve(exploded_skills, self.skills).select(
            "vacancy_id",
            "skill_id",
            "is_required",
            "match_source",
            self.load_time.alias("created_at"),
        )

    def raw_rows(self) -> DataFrame:
        """Build the raw metadata rows, keeping only each vacancy's latest payload as canonical JSON."""
        preserved_columns = col("id").alias("raw_id"), col("created_at").alias(
            "raw_since"
        )
        targets = self._with_stored("raw_source_metadata", *preserved_columns)
        targets = assign_surrogate_ids(
            targets, "raw_id", ["vacancy_id"], self.stored.raw_source_metadata
        )
        # Without the hint, Spark would broadcast a small load's payloads and parse them all in a single task.
        latest_records = self._winners(
            targets.hint("shuffle_hash"), "raw_id", "raw_since"
        )
        return latest_records.withColumn(
            "source_payload", canonical_json(col("payload"))
        ).select(
            col("raw_id").alias("id"),
            "vacancy_id",
            "source_name",
            col("vacancy_url").alias("source_url"),
            "source_payload",
            lit(PARSER_VERSION).alias("parser_version"),
            lit(HTTP_STATUS).alias("http_status"),
            checksum(col("source_payload")).alias("checksum"),
            "collected_at",
            self._created_at("raw_since"),
        )

    def _winners(self, targets: DataFrame, *columns: str) -> DataFrame:
        """Return the latest record for each target, with `vacancy_id` and the given `columns` from `targets`."""
        # The load order is unique per record, so a vacancy with many records cannot skew the join.
        return self.records.join(
            targets.select(*LOAD_ORDER, "vacancy_id", *columns), LOAD_ORDER
        )

    def _with_stored(self, name: str, *columns: Column) -> DataFrame:
        """Left-join `columns` from the stored table `name` onto the targets."""
        existing = filter_by_keys(self.stored[name], self._reloaded()).select(
            "vacancy_id", *columns
        )
        return self.targets.join(existing, "vacancy_id", "left")

    def _taken(self) -> DataFrame:
        if self.dropped is None:
            return self.records
        return self.records.join(self.dropped, self.dropped.columns, "left_anti")

    def _reloaded(self) -> DataFrame:
        return self.targets.filter(~col("is_new")).select("vacancy_id")

    def _created_at(self, existing_created_at: Column | str) -> Column:
        return coalesce(existing_created_at, self.load_time).alias("created_at")


def with_vacancy_ids(
    df: DataFrame, stored: StoreTables, *columns: str, among: DataFrame
) -> DataFrame:
    """Add `is_new`, an existing or new `vacancy_id`, and the stored `columns` to each distinct vacancy key.

    `among` must be a materialized DataFrame that contains every key in `df`.
    """
    existing = filter_by_keys(stored.vacancies, among.select(*VACANCY_KEY))
    existing = existing.select(*VACANCY_KEY, col("id").alias("vacancy_id"), *columns)
    joined = df.join(existing, VACANCY_KEY, "left").withColumn(
        "is_new", col("vacancy_id").isNull()
    )
    return assign_surrogate_ids(joined, "vacancy_id", VACANCY_KEY, stored.vacancies)
