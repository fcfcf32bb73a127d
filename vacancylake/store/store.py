"""The store: six tables in one directory, committed together atomically."""

from collections.abc import Collection, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancylake.operators.counts import count_rows_per_frame
from vacancylake.quality.constraints import enforce_constraints
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.sources.filesystem import FileSystemPath
from vacancylake.sources.scratch import new_scratch_path
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace, Table, VersionedTables
from vacancylake.store import catalog, layout
from vacancylake.store.state import BUCKETS, RECENT_TABLES, RECENT_SCHEMAS, StoreState

_DATABASES = "databases"


class Store(VersionedTables[StoreState]):
    """Versioned tables for roles, skills, vacancies, salaries, skill links and raw rows, plus the load logs."""

    snapshot_type = StoreState

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._own_paths: set[str] = set()

    def create(
        self,
        source_dir: str | None = None,
        copied: Collection[str] = tuple(STORE_SCHEMAS),
    ) -> Self:
        """Create any missing tables. Idempotent: existing tables are left unchanged.

        New tables are empty, but if `source_dir` is given, those in `copied` start as unvalidated, unbucketed
        copies of its tables. The store directory is self-contained and can be moved.
        """
        base = self.current()
        missing = {
            name: ddl
            for name, ddl in (STORE_SCHEMAS | RECENT_SCHEMAS).items()
            if name not in base.tables
        }
        if missing:
            source = source_dir and StoreTables.in_folder(self.spark, source_dir)
            changes = {
                name: Replace(source[name])
                for name in copied
                if source and name in missing
            }
            self.commit(self.prepare(base.followed_by(_empty_tables(missing)), changes))
        return self

    def fill(
        self, source: StoreTables, checked: Collection[str] = tuple(STORE_SCHEMAS)
    ) -> StoreState:
        """Overwrite all six tables with `source`, using the store's bucketed layout.

        Raises `ConstraintViolationError` without committing if any of the `checked` tables violates a row
        constraint or a unique key.
        """
        draft = self.prepare_rewrite(self.current(), source)
        enforce_constraints(draft.as_tables(), checked)
        return self.commit(draft)

    def prepare_rewrite(
        self, base: StoreState, source: StoreTables, num_buckets: int | None = None
    ) -> StoreState:
        """Rewrite all six tables from `source` according to `layout` and return the uncommitted snapshot.

        By default, `num_buckets` is derived from the number of vacancies.
        """
        num_buckets = num_buckets or layout.bucket_count(source.vacancies.count())
        conformed = {
            name: source[name].to(StructType.fromDDL(schema))
            for name, schema in STORE_SCHEMAS.items()
        }
        changes = {
            name: (
                layout.build_bucketed_replace(name, rows, num_buckets)
                if name in RECENT_TABLES
                else Replace(rows)
            )
            for name, rows in conformed.items()
        }
        with layout.bucketed_write_settings(self.spark):
            return self.prepare(
                base.followed_by(_empty_tables(RECENT_SCHEMAS)),
                changes,
                {BUCKETS: num_buckets},
            )

    def tables(self) -> StoreTables:
        """Return the tables of the latest committed snapshot. Readers are isolated from later commits."""
        return self._created().as_tables()

    def sizes(self) -> DataFrame:
        """Return the `row_count` of each of the six tables as of the latest commit."""
        tables = self.tables()
        return count_rows_per_frame(
            {name: tables[name] for name in STORE_SCHEMAS}, "table_name", "row_count"
        )

    def expose(self, database: str = "default") -> Self:
        """Register the six tables and five marts as views in a catalog database, visible to all sessions.

        The database is saved in the store metadata, so every later commit by any writer refreshes the views at once.
        """
        base = self._created()
        databases = base.notes.get(_DATABASES, [])
        catalog.define_views(base, database)
        if database not in databases:
            super().commit(base.followed_by({}, {_DATABASES: [*databases, database]}))
        return self

    def commit(self, draft: StoreState) -> StoreState:
        return self._shown(super().commit(draft))

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and abandoned drafts. Call between jobs, with no write in progress."""
        current = self.current()
        referenced_paths = {
            path for name in current.tables for path in current.paths(name)
        }
        table_dirs = (f"{self.folder}/{name}" for name in current.tables)
        all_paths = {
            f"{root}/{name}"
            for root in table_dirs
            for name in FileSystemPath(self.spark, root).names()
        }
        return sorted(all_paths - referenced_paths)

    def free_space(self) -> None:
        """Delete unreferenced directories written by this instance. Call only when old versions have no readers."""
        # Refresh the views first: a writer that failed just after committing leaves them on the previous version.
        self._shown(self.current())
        for path in self._own_paths & set(self.unused_folders()):
            self.spark.sql(f"DROP TABLE IF EXISTS {layout.catalog_name(path)}")
            FileSystemPath(self.spark, path).delete()
            self._own_paths.remove(path)

    def _shown(self, state: StoreState) -> StoreState:
        for database in state.notes.get(_DATABASES, []):
            catalog.define_views(state, database)
        return state

    def _new_folder(self, base: StoreState, name: str) -> str:
        folder = super()._new_folder(base, name)
        self._own_paths.add(f"{self.folder}/{folder}")
        return folder

    def _created(self) -> StoreState:
        state = self.current()
        if not state.version:
            raise FileNotFoundError(f"no store has been created in {self.folder}")
        return state


def open_working_store(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    copied: Collection[str] = tuple(STORE_SCHEMAS),
) -> Store:
    """Open the store in `store_dir` or a new scratch directory, initializing it from `data_dir` if it is new."""
    return Store(spark, store_dir or new_scratch_path(spark, "store")).create(
        data_dir, copied
    )


def _empty_tables(schemas: Mapping[str, str]) -> dict[str, Table]:
    return {
        name: Table(StructType.fromDDL(ddl).jsonValue())
        for name, ddl in schemas.items()
    }
