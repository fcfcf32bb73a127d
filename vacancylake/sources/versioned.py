"""Versioned tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a directory breaks concurrent readers. Every write
therefore goes to a new directory, and a small manifest, published last, lists each table's directories.
A table is the union of the rows in its directories. A job that fails before publishing its manifest
leaves the previous version intact.

    <folder>/_versions/000000000002.json
    <folder>/<table>/v2-<random>/part-*.parquet
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancylake.concurrency import run_concurrently
from vacancylake.functions.documents import MICROSECOND_TIMESTAMP_FORMAT
from vacancylake.sources.filesystem import FileSystemPath, escape_glob

# Spark's defaults would truncate timestamps to milliseconds, trim CSV fields, and escape quotes with a backslash.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": MICROSECOND_TIMESTAMP_FORMAT},
    "csv": {
        "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
        "header": True,
        "multiLine": True,
        "quoteAll": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class CommitConflictError(RuntimeError):
    """Another writer committed first. The change must be recomputed against the new version."""


@dataclass(frozen=True)
class Change:
    """A pending write of rows to a new directory."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def write(self, path: str) -> None:
        """Write the rows to `path`, which must not already exist."""
        writer = self.rows.write.format(self.format).options(
            **_FORMAT_OPTIONS[self.format]
        )
        writer.partitionBy(*self.partition_by).save(path)


class Replace(Change):
    """Replace the table's contents with `rows`."""


class Append(Change):
    """Append `rows` to the table."""


@dataclass(frozen=True)
class Table:
    """Metadata for one version of a table. `folders` are relative to the root directory shared by all tables."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    format: str = "parquet"


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of all tables. `notes` holds writer metadata committed with it."""

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    is_draft: bool = False

    @property
    def next_version(self) -> int:
        """The version number under which changes to this snapshot will be committed."""
        return self.version if self.is_draft else self.version + 1

    def paths(self, name: str) -> list[str]:
        """Return the data directories of table `name`."""
        return [f"{self.folder}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str) -> DataFrame:
        """Read table `name` as of this snapshot."""
        table = self.tables[name]
        reader = self.spark.read.schema(StructType.fromJson(table.schema)).options(
            **_FORMAT_OPTIONS[table.format]
        )
        df = reader.load([escape_glob(path) for path in self.paths(name)], table.format)
        # limit(0) tells the optimizer the table is empty, so it can eliminate joins against it.
        return df if table.folders else df.limit(0)

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read table `name`, or return an empty DataFrame with the schema of `template_df` if it does not exist."""
        return self.read(name) if name in self.tables else template_df.limit(0)

    def followed_by(
        self, tables: Mapping[str, Table], notes: Mapping[str, Any] | None = None
    ) -> Self:
        """Return a draft of the next version with the given tables and notes updated."""
        tables = {**self.tables, **tables}
        notes = {**self.notes, **(notes or {})}
        return replace(
            self, version=self.next_version, tables=tables, notes=notes, is_draft=True
        )


class VersionedTables[S: Snapshot]:
    """A directory of tables with atomic commits, supporting one writer at a time and any number of readers."""

    snapshot_type: type[S] = Snapshot

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = FileSystemPath(spark, folder).absolute()

    def current(self) -> S:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        names = FileSystemPath(self.spark, f"{self.folder}/_versions").names()
        return self.at(
            max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        )

    def at(self, version: int) -> S:
        """Return the snapshot at `version`."""
        if version == 0:
            return self.snapshot_type(self.spark, self.folder)
        manifest = json.loads(self._pointer(version).read_bytes())
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return self.snapshot_type(
            self.spark, self.folder, version, tables, manifest["notes"]
        )

    def prepare(
        self,
        base: S,
        changes: Mapping[str, Change],
        notes: Mapping[str, Any] | None = None,
    ) -> S:
        """Stage `changes` on top of `base`. The returned draft is readable, but hidden from others until committed."""
        writes = {
            name: partial(self._write, base, name, change)
            for name, change in changes.items()
        }
        return base.followed_by(run_concurrently(self.spark, writes), notes)

    def commit(self, draft: S) -> S:
        """Commit `draft` as the current version."""
        manifest = {
            "tables": {name: asdict(table) for name, table in draft.tables.items()},
            "notes": draft.notes,
        }
        try:
            self._pointer(draft.version).publish_text(json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.folder} already has a version {draft.version}"
            ) from error
        return replace(draft, is_draft=False)

    def publish(self, tables: Mapping[str, DataFrame]) -> S:
        """Replace the given tables in one commit."""
        return self.commit(
            self.prepare(
                self.current(), {name: Replace(df) for name, df in tables.items()}
            )
        )

    def _pointer(self, version: int) -> FileSystemPath:
        return FileSystemPath(
            self.spark, f"{self.folder}/_versions/{version:012d}.json"
        )

    def _new_folder(self, base: S, name: str) -> str:
        return f"{name}/v{base.next_version}-{uuid.uuid4().hex}"

    def _write(self, base: S, name: str, change: Change) -> Table:
        folder = self._new_folder(base, name)
        change.write(f"{self.folder}/{folder}")
        if isinstance(change, Append) and name in base.tables:
            return replace(
                base.tables[name], folders=[*base.tables[name].folders, folder]
            )
        return Table(change.rows.schema.jsonValue(), [folder], change.format)
