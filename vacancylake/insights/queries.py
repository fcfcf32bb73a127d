"""Exact market analyses over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vacancylake.insights import dictionary, market, reposts, stacks
from vacancylake.sources.tables import StoreTables, read_feed, read_table


def tag_texts_with_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag all stored texts with the skills in `taxonomy_rules` and flag missing vacancy-skill links."""
    return dictionary.tag_texts(
        StoreTables.in_folder(spark, data_dir),
        read_table(spark, data_dir, "taxonomy_rules"),
    )


def unmatched_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skills listed by employers that have no match in the built-in taxonomy."""
    return dictionary.find_unmatched_terms(read_feed(spark, data_dir))


def fuzzy_match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled or irregularly punctuated job titles to the built-in roles."""
    return dictionary.fuzzy_match_roles(read_table(spark, data_dir, "vacancies"))


def market_overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vacancy counts and salaries by role, source, country and work format, with all subtotals."""
    return market.overview_cube(StoreTables.in_folder(spark, data_dir))


def top_skills_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills per city, compared with the overall market."""
    return market.skills_by_city(StoreTables.in_folder(spark, data_dir))


def skill_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month skill demand trends for each role."""
    return market.momentum(StoreTables.in_folder(spark, data_dir))


def salary_disclosure_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salary disclosure rates between vacancies with a skill and the rest of their cohort."""
    return market.disclosure_bias(StoreTables.in_folder(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's vacancy count, city count, entry-level share, median salary and top skill."""
    return market.employer_profiles(StoreTables.in_folder(spark, data_dir))


def skill_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of each skill pair per role."""
    return stacks.pair_affinity(StoreTables.in_folder(spark, data_dir))


def role_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand similarity and the largest skill gap for each role pair and seniority level."""
    return stacks.role_similarity(StoreTables.in_folder(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that frequently co-occur in vacancies."""
    return stacks.find_frequent_itemsets(StoreTables.in_folder(spark, data_dir))


def entry_skill_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a skill learning order per role to qualify for the most entry-level vacancies."""
    return stacks.learning_path(StoreTables.in_folder(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vacancies that are reposts of the same job, within and across sources."""
    return reposts.cluster_reposts(read_table(spark, data_dir, "vacancies"))
