"""Entry points that build the five marts from the store tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vacancylake.marts import demand, pay
from vacancylake.sources.tables import StoreTables


def top_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by demand within each role and seniority level."""
    return demand.top_skills(StoreTables.in_folder(spark, data_dir))


def skills_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand for each skill per role and seniority level."""
    return demand.monthly_trend(StoreTables.in_folder(spark, data_dir))


def role_skill_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's distribution across roles and how often it is required."""
    return demand.skill_distribution(StoreTables.in_folder(spark, data_dir))


def junior_roles_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and salary statistics for intern and junior vacancies per role."""
    return pay.entry_level_overview(StoreTables.in_folder(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median salary with and without each skill, per role and seniority level."""
    return pay.salary_premium(StoreTables.in_folder(spark, data_dir))
