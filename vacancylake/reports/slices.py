"""Queries for filtered slices of the data marts.

A filter selects rows from the computed mart and never changes a count, share or rank. Where it is
safe, the filter is also pushed down to the fact tables before the join. A mart's size is bounded by
the number of roles, levels, skills and months rather than vacancies, so an unpartitioned window
can number a whole slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, row_number

from vacancylake import marts
from vacancylake.functions.columns import all_of
from vacancylake.marts.demand import Demand
from vacancylake.marts.population import filter_tables
from vacancylake.operators import Materializer
from vacancylake.sources.tables import StoreTables

MAX_RANK_LIMIT = 30

# Filters that are safe to push down to each mart's fact tables. A skill's rank depends on the other skills,
# and a role's share of a skill depends on the other roles. Spark pushes down level filters automatically.
_PUSHDOWN_FILTERS = {
    marts.top_skills: {"role_code"},
    marts.monthly_trend: {"role_code", "skill_slug", "month_start"},
    marts.skill_distribution: {"skill_slug"},
    marts.entry_level_overview: {"role_code"},
    marts.salary_premium: {"role_code", "skill_slug"},
}


@dataclass(frozen=True)
class Selection:
    """User-selected report filters. An empty field means no filter; `period` is a month in YYYY-MM format."""

    role_code: str | None = None
    levels: Sequence[str] | None = ()
    skill_slugs: Sequence[str] | None = ()
    period: str | None = None

    def __post_init__(self) -> None:
        if any(
            isinstance(values, str) and values
            for values in (self.levels, self.skill_slugs)
        ):
            raise TypeError("levels and skill_slugs are lists, not single texts")

    def demand(self, tables: StoreTables, materializer: Materializer) -> Demand:
        """Pre-aggregate demand for the selected role and levels so that several marts can share one large join."""
        if self.levels:
            tables = tables.replacing(
                vacancies=tables.vacancies.filter(
                    col("seniority_level").isin(*self.levels)
                )
            )
        return Demand.of(
            filter_tables(tables, [self.role_code] if self.role_code else [])
        ).summed(materializer)

    def rows_of(
        self,
        mart: Callable[..., DataFrame],
        tables: StoreTables,
        demand: Demand | None = None,
    ) -> DataFrame:
        """Build a mart and apply each filter whose column it contains. Demand-based marts can reuse `demand`."""
        filters = {
            "role_code": self.role_code and [self.role_code],
            "seniority_level": self.levels,
            "skill_slug": self.skill_slugs,
            "month_start": self.period
            and [datetime.strptime(self.period, "%Y-%m").date()],
        }
        active_filters = {name: values for name, values in filters.items() if values}
        pushdown_filters = {
            name: values
            for name, values in active_filters.items()
            if name in _PUSHDOWN_FILTERS.get(mart, ())
        }
        mart_df = (
            mart(tables, demand)
            if demand
            else mart(filter_tables(tables, **pushdown_filters))
        )
        return mart_df.filter(
            all_of(
                col(name).isin(*values)
                for name, values in active_filters.items()
                if name in mart_df.columns
            )
        )


UNFILTERED = Selection()


def roles(tables: StoreTables) -> DataFrame:
    """Return the code and name of every stored role, including unused roles, sorted by name."""
    return with_row_numbers(
        tables.job_roles.select("role_code", "role_name"), "role_name", "role_code"
    )


def role_sizes(tables: StoreTables) -> DataFrame:
    """Return total and active vacancy counts for every stored role, sorted by name. Unused roles have zero counts."""
    counts_df = tables.vacancies.groupBy(col("role_id").alias("id")).agg(
        count("*").alias("vacancy_count"), count_if("is_active").alias("active_count")
    )
    role_counts_df = tables.job_roles.join(counts_df, "id", "left").select(
        "role_code", "role_name", *counts_df.columns[1:]
    )
    return with_row_numbers(role_counts_df.fillna(0), "role_name", "role_code")


def top_skills(
    tables: StoreTables,
    selection: Selection = UNFILTERED,
    rank_limit: int = 10,
    demand: Demand | None = None,
) -> DataFrame:
    """Return the top `rank_limit` skills for each selected role and level."""
    if not 1 <= rank_limit <= MAX_RANK_LIMIT:
        raise ValueError(
            f"rank_limit must be from 1 to {MAX_RANK_LIMIT}, not {rank_limit}"
        )
    top_skills_df = selection.rows_of(marts.top_skills, tables, demand).filter(
        col("skill_rank") <= rank_limit
    )
    return with_row_numbers(top_skills_df, "role_code", "seniority_level", "skill_rank")


def skill_trends(tables: StoreTables, selection: Selection = UNFILTERED) -> DataFrame:
    """Return the selected monthly trends, sorted by month, role, level and descending vacancy count."""
    order_by = [
        "month_start",
        "role_code",
        "seniority_level",
        desc("vacancy_count"),
        "skill_name",
        "skill_slug",
    ]
    return with_row_numbers(selection.rows_of(marts.monthly_trend, tables), *order_by)


def salary_premiums(
    tables: StoreTables, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the selected salary premiums in descending order within each role and level."""
    order_by = [
        "role_code",
        "seniority_level",
        desc("salary_premium_abs"),
        "skill_name",
        "skill_slug",
    ]
    return with_row_numbers(selection.rows_of(marts.salary_premium, tables), *order_by)


def skill_spread(tables: StoreTables, selection: Selection = UNFILTERED) -> DataFrame:
    """Return each selected skill's distribution across roles, sorted by descending role share."""
    order_by = [
        "skill_name",
        desc("role_share_of_skill"),
        "role_code",
        "seniority_level",
        "skill_slug",
    ]
    return with_row_numbers(
        selection.rows_of(marts.skill_distribution, tables), *order_by
    )


def entry_level_cohorts(
    tables: StoreTables, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the selected intern and junior cohorts, sorted by descending vacancy count within each level."""
    overview_df = selection.rows_of(marts.entry_level_overview, tables)
    return with_row_numbers(
        overview_df, "seniority_level", desc("total_vacancies"), "role_code"
    )


def with_row_numbers(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report of bounded size by `order_by` and prepend a `row_no` column to preserve the order in exports."""
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return report_df.select(row_no.alias("row_no"), "*").orderBy("row_no")
