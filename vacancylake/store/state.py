"""A merge-on-read snapshot of the store: the base tables from the last compaction plus the rows loaded since.

Loads are append-only. Each appends its rows to `recent_<table>`, tagged with `load_no`, and each vacancy row lists
in `replaces` the tables in which it supersedes that vacancy's earlier rows. A row is current unless a later load has
superseded it, which takes one anti-join. `current_rows` defines this logic for both DataFrames and catalog views.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vacancylake.schemas import DERIVED_COLUMNS, STORE_SCHEMAS, VACANCY_ID_COLUMNS
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Append, Change, Snapshot
from vacancylake.store.layout import register_bucketed_table

RECENT_TABLES = {name: f"recent_{name}" for name in VACANCY_ID_COLUMNS}

RECENT_SCHEMAS = {
    RECENT_TABLES[name]: f"{STORE_SCHEMAS[name]}, load_no int"
    + (", replaces array<string>" if name == "vacancies" else "")
    for name in VACANCY_ID_COLUMNS
}

# Snapshot metadata key for the bucket count of the base tables. Not set for unbucketed copies.
BUCKETS = "buckets"

# Fallback SQL expressions for the derived columns of rows that have not been compacted.
_DERIVED_COLUMN_FALLBACKS = {
    "month_start": (
        "trunc(date_from_unix_date(int(floor(unix_seconds(coalesce(published_at, collected_at)) / 86400))), 'month')"
    ),
    "payload": "CAST(NULL AS VARIANT)",
    "unparsed_payload": "source_payload",
}


class StoreState(Snapshot):
    """A snapshot of the store. Reading any of its six tables returns only current rows."""

    def read(self, name: str) -> DataFrame:
        return self.as_tables()[name] if name in RECENT_TABLES else super().read(name)

    def as_tables(self) -> StoreTables:
        """Return the tables for analytics, including the derived columns that make column-pruned reads cheap."""
        return StoreTables(self._read_with_derived)

    def revised(self, rows: Mapping[str, DataFrame]) -> dict[str, Change]:
        """Return changes that replace all rows for the given `vacancies` in each given table with `rows`."""
        return self._appended(rows, replaces=rows.keys())

    def extended(self, rows: Mapping[str, DataFrame]) -> dict[str, Change]:
        """Return insert-only changes for `rows`, whose keys must not already exist in the store."""
        return self._appended(rows, replaces=())

    def current_rows(self, name: str, resolve_table: Callable[[str], str]) -> str:
        """Build the query for the current rows of `name`. `resolve_table` maps an unbucketed table to its SQL name."""
        columns = StructType.fromDDL(STORE_SCHEMAS[name]).names
        if name not in RECENT_TABLES:
            return f"SELECT {', '.join(columns)} FROM {resolve_table(name)}"

        key = VACANCY_ID_COLUMNS[name]
        derived = DERIVED_COLUMNS.get(name, {})
        num_buckets = self.notes.get(BUCKETS)
        # Spark only detects that both union branches are co-partitioned through an alias it cannot optimize away.
        columns = [
            f"{key.upper()} AS {key}" if num_buckets and column == key else column
            for column in columns
        ]
        select_list = ", ".join(
            [
                *columns,
                *(
                    f"{_DERIVED_COLUMN_FALLBACKS[column]} AS {column}"
                    for column in derived
                ),
            ]
        )
        if num_buckets:
            table = register_bucketed_table(
                self.spark, name, *self.paths(name), num_buckets
            )
            base_query = f"SELECT {', '.join([*columns, *derived])} FROM {table} stored"
        else:
            base_query = f"SELECT {select_list} FROM {resolve_table(name)} stored"
        if not any(self.tables[recent].folders for recent in RECENT_TABLES.values()):
            return base_query

        # Repartition recent rows to match the buckets, so they are the only rows shuffled for a join on vacancy ID.
        hint = f"/*+ REPARTITION({num_buckets}, {key}) */" if num_buckets else ""
        anti_join_clause = (
            f"ANTI JOIN {resolve_table(RECENT_TABLES['vacancies'])} later"
            f" ON later.id = stored.{key} AND array_contains(later.replaces, '{name}')"
        )
        return (
            f"{base_query} {anti_join_clause} UNION ALL SELECT {hint} {select_list} FROM {resolve_table(RECENT_TABLES[name])} stored"
            f" {anti_join_clause} AND later.load_no > stored.load_no"
        )

    def _read_with_derived(self, name: str) -> DataFrame:
        if name not in RECENT_TABLES:
            return super().read(name)
        frames = {}

        def bind_table(table: str) -> str:
            frames[table] = Snapshot.read(self, table)
            return f"{{{table}}}"

        query = self.current_rows(name, bind_table)
        return self.spark.sql(query, **frames)

    def _appended(
        self, rows: Mapping[str, DataFrame], replaces: Collection[str]
    ) -> dict[str, Change]:
        load_metadata = {
            "load_no": lit(self.next_version),
            "replaces": lit(list(replaces)).cast("array<string>"),
        }
        return {
            RECENT_TABLES[name]: Append(
                df.withColumns(load_metadata).to(
                    StructType.fromDDL(RECENT_SCHEMAS[RECENT_TABLES[name]])
                )
            )
            for name, df in rows.items()
        }
