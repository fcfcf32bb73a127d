"""Publishes tables for consumers that read them by folder path and format alone.

    <folder>/<table>/part-*                    committed rows only
    <folder>/_drafts/<table>/v2-<random>       staged output of an in-progress write
    <folder>/_superseded/<table>/v2-<random>   the data replaced by that write

Spark and Hadoop readers skip names that begin with an underscore, so even a recursive read of the whole
folder sees only committed rows. A commit publishes its pointer and then swaps each table in with two renames.
The table's folder is missing between the renames: a reader may have to retry, but never gets incorrect rows.
"""

from pyspark.sql import SparkSession

from vacancylake.sources.filesystem import FileSystemPath
from vacancylake.sources.scratch import new_scratch_path
from vacancylake.sources.versioned import (
    Append,
    Change,
    Snapshot,
    Table,
    VersionedTables,
)


class Publication(Snapshot):
    """A version of the published tables. Once a later version replaces a table, reads return the newer rows.

    A commit moves files, so re-read tables after a commit instead of reusing DataFrames created before it.
    """

    def paths(self, name: str) -> list[str]:
        (draft_path,) = super().paths(name)
        return [
            (
                draft_path
                if FileSystemPath(self.spark, draft_path).exists()
                else f"{self.folder}/{name}"
            )
        ]


class PublishedTables(VersionedTables[Publication]):
    """Tables that are written out of sight, and replaced whole in the folders that their readers know."""

    snapshot_type = Publication

    def commit(self, draft: Publication) -> Publication:
        return self.bring_in(super().commit(draft))

    def bring_in(self, committed: Publication) -> Publication:
        """Move a committed version's drafts to their published paths. This also completes an interrupted commit."""
        for name in committed.tables:
            (current_path,), published_path = (
                committed.paths(name),
                f"{self.folder}/{name}",
            )
            if current_path == published_path:
                continue
            if FileSystemPath(self.spark, published_path).exists():
                FileSystemPath(self.spark, published_path).move_to(
                    f"{self.folder}/_superseded/{name}/{current_path.rpartition('/')[2]}"
                )
            FileSystemPath(self.spark, current_path).move_to(published_path)
        return committed

    def _new_folder(self, base: Publication, name: str) -> str:
        return f"_drafts/{super()._new_folder(base, name)}"

    def _write(self, base: Publication, name: str, change: Change) -> Table:
        if isinstance(change, Append):
            raise ValueError(
                f"a published table is replaced whole; append to {name} in `VersionedTables`"
            )
        return super()._write(base, name, change)


def open_output_tables(
    spark: SparkSession, output_dir: str | None, label: str
) -> PublishedTables:
    """Open the published tables in `output_dir`, defaulting to a new scratch folder."""
    return PublishedTables(spark, output_dir or new_scratch_path(spark, label))
