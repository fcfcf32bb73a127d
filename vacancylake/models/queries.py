"""Entry points that run approximate queries and models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vacancylake.models import (
    aliases,
    classifiers,
    effects,
    families,
    intervals,
    pay,
    sketches,
)
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.tables import StoreTables, read_feed, read_table


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles for each role and seniority level."""
    return sketches.estimate_salary_bands(StoreTables.in_folder(spark, data_dir))


def approx_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary premium using quantile sketches."""
    return sketches.estimate_salary_premium(StoreTables.in_folder(spark, data_dir))


def approx_employer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, a demand metric that one large employer cannot inflate."""
    return sketches.estimate_distinct_employers(StoreTables.in_folder(spark, data_dir))


def premium_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each salary premium, since medians of small groups are unstable."""
    return intervals.bootstrap_premium_intervals(StoreTables.in_folder(spark, data_dir))


def adjusted_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary premium, controlling for role, seniority and all other skills."""
    return effects.estimate_adjusted_premiums(StoreTables.in_folder(spark, data_dir))


def estimate_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the monthly salary of every active vacancy, including those that do not list one."""
    return pay.predict_salaries(StoreTables.in_folder(spark, data_dir))


def learn_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict roles from stored examples to cover the vague, misspelt and non-English titles that rules miss."""
    return classifiers.predict_roles(StoreTables.in_folder(spark, data_dir))


def infer_unknown_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seniority level of every vacancy, including those whose level is unknown."""
    return classifiers.predict_levels(StoreTables.in_folder(spark, data_dir))


def cluster_skill_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster vacancies into job families by required skills and write the cluster profiles."""
    output = open_output_tables(spark, output_dir, "families")
    return families.cluster_vacancies(StoreTables.in_folder(spark, data_dir), output)


def discover_skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new rules for unrecognized spellings, abbreviations and translations of known skills."""
    skills, rules = (
        read_table(spark, data_dir, name) for name in ("skills", "taxonomy_rules")
    )
    return aliases.propose_aliases(read_feed(spark, data_dir), skills, rules)
