"""Report tables for the market dashboard. Shares are converted to percentages and all metrics stay numeric."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    map_from_arrays,
    min_by,
    row_number,
    when,
)

from vacancylake import marts
from vacancylake.functions.numbers import percent
from vacancylake.functions.times import month_label
from vacancylake.marts.demand import Demand
from vacancylake.marts.population import COHORT_NAME_COLUMNS, SKILL_NAME_COLUMNS
from vacancylake.reports import slices
from vacancylake.reports.slices import Selection, with_row_numbers
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace, VersionedTables
from vacancylake.vocabulary import ENTRY_LEVELS

# Default dashboard filters and display limits for each ranking.
DEFAULT_SELECTION = Selection(levels=ENTRY_LEVELS)
RANK_LIMIT = 15
DEFAULT_SKILL_COUNT = 3
TOP_SKILLS_LIMIT = 12
TILE_COUNT = 6

_MATRIX_ROW_KEYS = ["seniority_level", *SKILL_NAME_COLUMNS]
_MATRIX_PREFIX = "pct_"


def get_skill_options(top_skills_df: DataFrame) -> DataFrame:
    """Return the distinct skills in a ranking, numbered in case-insensitive name order."""
    return with_row_numbers(
        top_skills_df.select(*SKILL_NAME_COLUMNS).distinct(),
        lower("skill_name"),
        "skill_slug",
    )


def get_filter_options(
    tables: StoreTables, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the role, skill and month filter options, given the currently selected role and levels."""
    demand = _materialize_demand(tables, selection)
    skills_df = get_skill_options(_rank_skills(tables, selection, demand))
    trend_df = replace(selection, period=None).rows_of(
        marts.monthly_trend, tables, demand
    )
    if not selection.skill_slugs:
        trend_df = trend_df.join(
            skills_df.filter(col("row_no") <= DEFAULT_SKILL_COUNT),
            "skill_slug",
            "left_semi",
        )
    periods_df = with_row_numbers(
        trend_df.select(month_label("month_start").alias("period")).distinct(), "period"
    )

    def to_options(
        df: DataFrame, kind: str, code_column: str, name_column: str
    ) -> DataFrame:
        return df.select(lit(kind), code_column, name_column, "row_no").toDF(
            "kind", "option_code", "option_name", "row_no"
        )

    return (
        to_options(slices.roles(tables), "role", "role_code", "role_name")
        .union(to_options(skills_df, "skill", "skill_slug", "skill_name"))
        .union(to_options(periods_df, "period", "period", "period"))
    )


def get_period_trend(
    tables: StoreTables,
    selection: Selection = slices.UNFILTERED,
    demand: Demand | None = None,
) -> DataFrame:
    """Return skill demand for the selected month, or for all months if none is selected."""
    trend_df = selection.rows_of(marts.monthly_trend, tables, demand)
    return trend_df.select(
        "month_start",
        *COHORT_NAME_COLUMNS,
        *SKILL_NAME_COLUMNS,
        "vacancy_count",
        _share_pct(),
    )


def get_leading_skills(
    tables: StoreTables, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top rows of the selected skill ranking, with tile numbers on the first `TILE_COUNT`."""
    top_skills_df = _rank_skills(tables, selection).filter(
        col("row_no") <= TOP_SKILLS_LIMIT
    )
    tile_no = when(col("row_no") <= TILE_COUNT, col("row_no")).alias("tile_no")
    return top_skills_df.select(
        "row_no",
        tile_no,
        "seniority_level",
        *SKILL_NAME_COLUMNS,
        "vacancy_count",
        _share_pct(),
    )


def build_premium_leaderboard(
    tables: StoreTables, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the highest salary premiums for the selection. Negative premiums are not excluded."""
    order_by = [
        desc("salary_premium_abs"),
        "role_code",
        "seniority_level",
        "skill_name",
        "skill_slug",
    ]
    top_premiums_df = (
        selection.rows_of(marts.salary_premium, tables)
        .orderBy(*order_by)
        .limit(TOP_SKILLS_LIMIT)
    )
    return with_row_numbers(top_premiums_df, *order_by).select(
        "row_no",
        *COHORT_NAME_COLUMNS,
        *SKILL_NAME_COLUMNS,
        "vacancies_with_skill",
        "salary_premium_abs",
        "salary_premium_pct",
    )


def build_entry_level_report(
    tables: StoreTables, selection: Selection = slices.UNFILTERED
) -> DataFrame:
    """Build the entry-level overview in report order and flag the largest cohort."""
    size_window = Window.orderBy(desc("total_vacancies"), "row_no")
    return (
        slices.entry_level_cohorts(tables, selection)
        .select(
            "row_no",
            *COHORT_NAME_COLUMNS,
            "total_vacancies",
            "salary_vacancies",
            percent("salary_coverage").alias("coverage_pct"),
            "median_salary_mid",
            (row_number().over(size_window) == 1).alias("is_largest"),
        )
        .orderBy("row_no")
    )


def publish_matrix(
    tables: StoreTables,
    output: VersionedTables,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write `role_skill_matrix`, pivoted to one share column per role, and return it unpivoted.

    A cell is null if the skill is not among the role's top skills. The role filter is ignored so
    that all roles are compared.
    """
    ranking_df = _rank_skills(tables, replace(selection, role_code=None))
    staged = output.prepare(output.current(), {"ranking": Replace(ranking_df)})
    ranking_df = staged.read("ranking")
    matrix_df = (
        ranking_df.withColumn("heading", concat(lit(_MATRIX_PREFIX), "role_code"))
        .groupBy(*_MATRIX_ROW_KEYS)
        .pivot("heading")
        .agg(F.max(percent("vacancy_share")))
    )
    committed_df = output.commit(
        output.prepare(staged, {"role_skill_matrix": Replace(matrix_df)})
    ).read("role_skill_matrix")

    role_codes = [
        column.removeprefix(_MATRIX_PREFIX)
        for column in committed_df.columns[len(_MATRIX_ROW_KEYS) :]
    ]
    # Alias columns by position, since role codes may contain characters that need escaping in a column name.
    aliases = [f"slot_{position}" for position in range(len(role_codes))]
    shares_by_role = map_from_arrays(
        lit(role_codes).cast("array<string>"), array(*aliases).cast("array<double>")
    )
    return (
        committed_df.toDF(*_MATRIX_ROW_KEYS, *aliases)
        .select(
            *_MATRIX_ROW_KEYS, explode(shares_by_role).alias("role_code", "share_pct")
        )
        .join(tables.job_roles, "role_code")
        .select(*_MATRIX_ROW_KEYS, "role_code", "role_name", "share_pct")
    )


def publish_dashboard(
    tables: StoreTables,
    output: VersionedTables,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write the four report tables of a dashboard view in a single commit and return a one-row market summary.

    If no skills are selected, default to the ranking's first `DEFAULT_SKILL_COUNT` skills in name
    order. The trend table covers all selected skills; the premium table covers only the first.
    """
    demand = _materialize_demand(tables, selection)
    ranking_df = (
        _rank_skills(tables, selection, demand)
        .select("*", _share_pct())
        .drop("vacancy_share")
    )
    overview_writes = {
        "top_skills": Replace(ranking_df),
        "entry_level": Replace(build_entry_level_report(tables, selection)),
    }
    staged = output.prepare(output.current(), overview_writes)

    slugs = list(selection.skill_slugs or ())
    if not slugs:
        slugs = [
            row.skill_slug
            for row in get_skill_options(staged.read("top_skills")).take(
                DEFAULT_SKILL_COUNT
            )
        ]
    premiums_df = (
        slices.salary_premiums(tables, replace(selection, skill_slugs=slugs[:1]))
        .withColumn("premium_pct", percent("salary_premium_pct"))
        .drop("salary_premium_pct")
    )
    skill_writes = {
        "trend": Replace(
            get_period_trend(tables, replace(selection, skill_slugs=slugs), demand)
        ),
        "premium": Replace(premiums_df),
    }
    committed = output.commit(output.prepare(staged, skill_writes))

    return committed.read("top_skills").select(
        tables.job_roles.select(count("*")).scalar().alias("role_count"),
        count("*").alias("top_rows"),
        count_distinct("skill_slug").alias("distinct_skills"),
        min_by("skill_name", "row_no").alias("top_skill"),
        lit(",".join(slugs) or None).cast("string").alias("selected_skills"),
        committed.read("trend").select(count("*")).scalar().alias("trend_rows"),
        committed.read("premium")
        .select(F.max("salary_premium_abs"))
        .scalar()
        .alias("max_premium"),
    )


def _materialize_demand(tables: StoreTables, selection: Selection) -> Demand:
    return selection.demand(tables, partial(materialize, label="demand"))


def _rank_skills(
    tables: StoreTables, selection: Selection, demand: Demand | None = None
) -> DataFrame:
    return slices.top_skills(
        tables, replace(selection, skill_slugs=()), RANK_LIMIT, demand
    )


def _share_pct() -> Column:
    return percent("vacancy_share").alias("share_pct")
