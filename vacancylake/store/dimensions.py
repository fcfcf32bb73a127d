"""Upsert roles and skills into the dimension tables. Existing codes keep their ids and are never deleted."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, struct, when

from vacancylake.operators.ids import assign_surrogate_ids
from vacancylake.operators.lookups import join_dimension
from vacancylake.sources.tables import StoreTables
from vacancylake.taxonomy import Concept


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the names of its code, display name and category columns."""

    kind: str
    table: str
    code: str
    name: str
    category: str

    @property
    def labels(self) -> list[str]:
        """The code, name and category columns."""
        return [self.code, self.name, self.category]

    def describe(self, codes: DataFrame, concepts: Iterable[Concept]) -> DataFrame:
        """Return the distinct `codes` with their name and category looked up in `concepts`."""
        entries = [
            lit(item)
            for concept in concepts
            for item in (concept.code, [concept.name, concept.category])
        ]
        labels = create_map(*entries)[col(self.code)]
        return (
            codes.select(self.code)
            .distinct()
            .withColumns({self.name: labels[0], self.category: labels[1]})
        )

    def merge(
        self,
        tables: StoreTables,
        source_df: DataFrame,
        load_time: Column,
        *,
        overwrite: bool,
    ) -> DataFrame:
        """Return the dimension merged with `source_df`, with an `outcome` for each row.

        `source_df` must have one row per code. With `overwrite`, existing names and categories are updated too.
        """
        target_df = tables[self.table]
        updates = source_df.select(
            self.code, struct(self.name, self.category).alias("offer")
        )
        is_new = col("id").isNull()
        should_write = col("offer").isNotNull() if overwrite else is_new
        assignments = {
            column: when(should_write, col("offer")[column]).otherwise(col(column))
            for column in (self.name, self.category)
        }
        assignments["created_at"] = coalesce("created_at", load_time)
        assignments["outcome"] = outcome(~is_new, should_write)
        if "is_active" in target_df.columns:
            assignments["is_active"] = coalesce("is_active", lit(True))
        merged_df = target_df.join(updates, self.code, "full").withColumns(assignments)
        return assign_surrogate_ids(merged_df, "id", [self.code], target_df).select(
            *target_df.columns, "outcome"
        )

    def resolve(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Add `role_id` or `skill_id` to `df`, which must contain the code column and `vacancy_id`."""
        ids = dimension_df.select(self.code, col("id").alias(f"{self.kind}_id"))
        return join_dimension(df, ids, self.code, "vacancy_id")


ROLES = Dimension("role", "job_roles", "role_code", "role_name", "role_group")
SKILLS = Dimension("skill", "skills", "skill_slug", "skill_name", "skill_category")


def outcome(existed: Column, was_written: Column) -> Column:
    """Classify a merged row as untouched, updated or inserted."""
    return (
        when(~was_written, "untouched").when(existed, "updated").otherwise("inserted")
    )
