"""Skill demand marts by role and seniority level, overall and monthly."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from vacancylake.functions.numbers import share
from vacancylake.functions.times import vacancy_month
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_NAME_COLUMNS,
    SKILL_NAME_COLUMNS,
    get_active_vacancies,
    join_skill_links,
    with_role_and_skill_names,
)
from vacancylake.operators import Materializer
from vacancylake.operators.counts import union_all
from vacancylake.sources.tables import StoreTables

MONTH_COHORT_KEYS = ["month_start", *COHORT_KEYS]

TREND_COLUMNS = [
    "month_start",
    *COHORT_NAME_COLUMNS,
    *SKILL_NAME_COLUMNS,
    "vacancy_count",
    "vacancy_share",
]


@dataclass(frozen=True)
class Demand:
    """Vacancy and skill mention counts, additive across months, roles and seniority levels."""

    postings: DataFrame
    mentions: DataFrame

    @classmethod
    def of(cls, tables: StoreTables) -> Self:
        """Build demand from all active vacancies."""
        vacancies = get_active_vacancies(tables).select(
            "vacancy_id", vacancy_month().alias("month_start"), *COHORT_KEYS
        )
        mentions = join_skill_links(vacancies, tables).withColumns(
            {"vacancy_count": lit(1), "required_count": col("is_required").cast("int")}
        )
        return cls(vacancies.withColumn("group_size", lit(1)), mentions)

    def summed(self, materialize: Materializer) -> "Demand":
        """Pre-aggregate and materialize the mention counts so that several marts share one large join."""
        return Demand(self.postings, materialize(self.counts(MONTH_COHORT_KEYS)))

    def corrected(self, added: "Demand", removed: "Demand") -> "Demand":
        """Return this demand plus `added` minus `removed`, dropping groups whose count is no longer positive."""
        negated_mentions = removed.mentions.withColumns(
            {name: -col(name) for name in ("vacancy_count", "required_count")}
        )
        retractions = Demand(
            removed.postings.withColumn("group_size", -col("group_size")),
            negated_mentions,
        )
        combined = Demand(
            union_all(
                demand.sizes(MONTH_COHORT_KEYS) for demand in (self, added, retractions)
            ),
            union_all(
                demand.counts(MONTH_COHORT_KEYS)
                for demand in (self, added, retractions)
            ),
        )
        sizes = combined.sizes(MONTH_COHORT_KEYS)
        counts = combined.counts(MONTH_COHORT_KEYS)
        return Demand(
            sizes.filter(col("group_size") > 0), counts.filter(col("vacancy_count") > 0)
        )

    def sizes(self, group_keys: Sequence[str]) -> DataFrame:
        """Count vacancies per group as `group_size`, including those without skills."""
        return self.postings.groupBy(*group_keys).agg(
            F.sum("group_size").alias("group_size")
        )

    def counts(self, group_keys: Sequence[str]) -> DataFrame:
        """Sum `vacancy_count` and `required_count` per group and `skill_id`."""
        return self.mentions.groupBy(*group_keys, "skill_id").agg(
            F.sum("vacancy_count").alias("vacancy_count"),
            F.sum("required_count").alias("required_count"),
        )

    def shares(self, group_keys: Sequence[str]) -> DataFrame:
        """Return the skill counts with `group_size` and `vacancy_share` added."""
        counts = self.counts(group_keys).join(self.sizes(group_keys), list(group_keys))
        return counts.withColumn("vacancy_share", share("vacancy_count", "group_size"))


def top_skills(tables: StoreTables, demand: Demand | None = None) -> DataFrame:
    """Return the vacancy count, share and rank of each skill per role and seniority level."""
    skill_shares = with_role_and_skill_names(
        (demand or Demand.of(tables)).shares(COHORT_KEYS), tables
    )
    # Partition by role code so that filters on the mart can be pushed down through the window.
    rank_window = Window.partitionBy("role_code", "seniority_level").orderBy(
        desc("vacancy_count"), "skill_name", "skill_slug"
    )
    rank = row_number().over(rank_window).cast("bigint")
    return skill_shares.select(
        *COHORT_NAME_COLUMNS,
        *SKILL_NAME_COLUMNS,
        "vacancy_count",
        "vacancy_share",
        rank.alias("skill_rank"),
    )


def monthly_trend(tables: StoreTables, demand: Demand | None = None) -> DataFrame:
    """Return each skill's count and share per month, role and level. Months with no mentions are omitted."""
    return with_role_and_skill_names(
        (demand or Demand.of(tables)).shares(MONTH_COHORT_KEYS), tables
    ).select(*TREND_COLUMNS)


def skill_distribution(tables: StoreTables, demand: Demand | None = None) -> DataFrame:
    """Return each skill's penetration per role, the role's share of its demand at that level, and its required share."""
    level_total = F.sum("vacancy_count").over(
        Window.partitionBy("skill_id", "seniority_level")
    )
    skill_shares = (
        (demand or Demand.of(tables))
        .shares(COHORT_KEYS)
        .withColumn("at_level", level_total)
    )
    return with_role_and_skill_names(skill_shares, tables).select(
        *COHORT_NAME_COLUMNS,
        *SKILL_NAME_COLUMNS,
        "vacancy_count",
        col("vacancy_share").alias("skill_penetration_in_role"),
        share("vacancy_count", "at_level").alias("role_share_of_skill"),
        share("required_count", "vacancy_count").alias("required_share"),
    )
