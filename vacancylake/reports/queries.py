"""Standard report queries and dashboard views over the store tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vacancylake.reports import dashboard, slices
from vacancylake.reports.dashboard import DEFAULT_SELECTION
from vacancylake.reports.drill_down import get_vacancy_details
from vacancylake.reports.slices import Selection
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.tables import StoreTables
from vacancylake.vocabulary import ENTRY_LEVELS

ENTRY_LEVEL_SCIENTISTS = Selection("data_scientist", ENTRY_LEVELS)
ENTRY_LEVEL_ANALYSTS = Selection("data_analyst", ENTRY_LEVELS)
EARLY_CAREER_ANALYSTS = Selection("data_analyst", ("junior", "middle"))
PRODUCT_ANALYSTS = Selection("product_analyst")
CORE_ENTRY_SKILLS = Selection(
    levels=ENTRY_LEVELS, skill_slugs=("python", "sql", "a_b_testing")
)


def list_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored roles with their vacancy counts, sorted by name."""
    return slices.role_sizes(StoreTables.in_folder(spark, data_dir))


def top_skills_for_slice(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = ENTRY_LEVEL_SCIENTISTS,
    rank_limit: int = 10,
) -> DataFrame:
    """Return the most in-demand skills for the selected role and levels."""
    return slices.top_skills(
        StoreTables.in_folder(spark, data_dir), selection, rank_limit
    )


def skill_trends_for_slice(
    spark: SparkSession, data_dir: str, selection: Selection = CORE_ENTRY_SKILLS
) -> DataFrame:
    """Return the monthly demand trend for the selected skills."""
    return slices.skill_trends(StoreTables.in_folder(spark, data_dir), selection)


def salary_premium_for_slice(
    spark: SparkSession, data_dir: str, selection: Selection = EARLY_CAREER_ANALYSTS
) -> DataFrame:
    """Return each skill's salary premium for the selected role and levels."""
    return slices.salary_premiums(StoreTables.in_folder(spark, data_dir), selection)


def skill_spread_for_slice(
    spark: SparkSession, data_dir: str, selection: Selection = PRODUCT_ANALYSTS
) -> DataFrame:
    """Return the selected role's share of the demand for each skill."""
    return slices.skill_spread(StoreTables.in_folder(spark, data_dir), selection)


def entry_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry-level overview in report order, with the largest cohort flagged."""
    return dashboard.build_entry_level_report(StoreTables.in_folder(spark, data_dir))


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the available role, skill and month filter options."""
    return dashboard.get_filter_options(
        StoreTables.in_folder(spark, data_dir), selection
    )


def trend_for_period(
    spark: SparkSession, data_dir: str, period: str | None = "2026-03"
) -> DataFrame:
    """Return skill demand for one month (YYYY-MM), or for all months if `period` is `None`."""
    return dashboard.get_period_trend(
        StoreTables.in_folder(spark, data_dir), Selection(period=period)
    )


def role_skill_matrix(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the role-by-skill share matrix and return it unpivoted."""
    output = open_output_tables(spark, output_dir, "matrix")
    return dashboard.publish_matrix(
        StoreTables.in_folder(spark, data_dir), output, selection
    )


def premium_leaderboard(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the twelve highest salary premiums, for entry-level vacancies by default."""
    return dashboard.build_premium_leaderboard(
        StoreTables.in_folder(spark, data_dir), selection
    )


def leading_skills(
    spark: SparkSession, data_dir: str, selection: Selection = ENTRY_LEVEL_ANALYSTS
) -> DataFrame:
    """Return the top skills for the selected role's market overview."""
    return dashboard.get_leading_skills(
        StoreTables.in_folder(spark, data_dir), selection
    )


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all report tables of a dashboard view and return its market summary."""
    output = open_output_tables(spark, output_dir, "dashboard")
    return dashboard.publish_dashboard(
        StoreTables.in_folder(spark, data_dir), output, selection
    )


def drill_down_to_vacancies(
    spark: SparkSession,
    data_dir: str,
    role_code: str = "data_analyst",
    skill_slug: str = "sql",
    levels: Sequence[str] = (),
    months: Sequence[str] = ("2026-01", "2026-02", "2026-03"),
) -> DataFrame:
    """Return the active vacancies underlying the marts for a role, skill and months, with salary and raw payload."""
    return get_vacancy_details(
        StoreTables.in_folder(spark, data_dir), role_code, skill_slug, levels, months
    )
