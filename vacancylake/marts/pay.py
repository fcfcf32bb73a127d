"""Salary marts: the entry-level overview and the salary premium per skill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from vacancylake.functions.numbers import safe_divide, share
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_NAME_COLUMNS,
    COHORT_SKILL_KEYS,
    SKILL_NAME_COLUMNS,
    get_active_vacancies,
    get_active_vacancies_with_salary,
    join_skill_links,
    with_role_and_skill_names,
    with_role_names,
    with_salary,
)
from vacancylake.operators import quantiles
from vacancylake.sources.tables import StoreTables
from vacancylake.vocabulary import ENTRY_LEVELS

# The money type has 10^12 values in cents, so this gives at most a million bands of about a million values each.
SALARY_BAND_BITS = 20

SALARY_MEASURES = [
    "total_vacancies",
    "salary_vacancies",
    "salary_coverage",
    "median_salary_mid",
    "average_salary_mid",
]
PREMIUM_MEASURES = [
    "vacancies_with_skill",
    "vacancies_without_skill",
    "median_salary_with_skill",
    "median_salary_without_skill",
    "salary_premium_abs",
    "salary_premium_pct",
]


def summarize_salaries(histogram: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute vacancy counts, salary coverage, exact median and mean per group from a histogram of nullable cents."""
    non_null_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("weight").alias("total_vacancies"),
        F.sum(non_null_weight).alias("salary_vacancies"),
        F.sum(col("value").cast("decimal(12,0)") * col("weight")).alias("total_cents"),
    )
    medians = quantiles.exact_quantiles(
        histogram, group_keys, {"median_cents": 0.5}, SALARY_BAND_BITS
    )
    return totals.join(medians, list(group_keys), "left").select(
        *group_keys,
        "total_vacancies",
        "salary_vacancies",
        share("salary_vacancies", "total_vacancies").alias("salary_coverage"),
        (col("median_cents") / 100).alias("median_salary_mid"),
        (safe_divide("total_cents", "salary_vacancies", 0) / 100)
        .cast("double")
        .alias("average_salary_mid"),
    )


def entry_level_overview(tables: StoreTables) -> DataFrame:
    """Return counts and salary statistics for intern and junior vacancies per role."""
    entry_level = get_active_vacancies(tables).filter(
        col("seniority_level").isin(*ENTRY_LEVELS)
    )
    histogram = quantiles.build_histogram(
        with_salary(entry_level, tables), COHORT_KEYS, col("cents")
    )
    return with_role_names(summarize_salaries(histogram, COHORT_KEYS), tables).select(
        *COHORT_NAME_COLUMNS, *SALARY_MEASURES
    )


def salary_premium(tables: StoreTables) -> DataFrame:
    """Compare the exact median salary with and without each skill, per role and seniority level."""
    median_rows = locate_salaries_by_skill_presence(
        tables, quantiles.make_rank_selector([0.5])
    )
    return with_role_and_skill_names(
        compute_premium_measures(median_rows), tables
    ).select(*COHORT_NAME_COLUMNS, *SKILL_NAME_COLUMNS, *PREMIUM_MEASURES)


def locate_salaries_by_skill_presence(
    tables: StoreTables, rank_selector: quantiles.RankSelector
) -> DataFrame:
    """Return the salaries at the selected ranks for each cohort, skill and `has_skill` value.

    Vacancies without a skill are never enumerated, since that would duplicate each vacancy for every
    skill it lacks. Their histogram is the cohort histogram minus the skill histogram. The subtraction
    is applied to band totals first, then to individual salaries only in the bands containing those ranks.
    """
    vacancies_with_salary = get_active_vacancies_with_salary(tables)
    cohort_histogram = _build_banded_histogram(vacancies_with_salary, COHORT_KEYS)
    skill_histogram = _build_banded_histogram(
        join_skill_links(vacancies_with_salary, tables), COHORT_SKILL_KEYS
    )
    group_keys = [*COHORT_SKILL_KEYS, "has_skill"]

    skill_bands = quantiles.sum_band_weights(
        skill_histogram, COHORT_SKILL_KEYS
    ).withColumnRenamed("weight", "held")
    # Referencing `held` keeps this branch's plan identical to the others up to the shuffle, so Spark reuses the exchange.
    cohort_skills = (
        skill_bands.groupBy(*COHORT_SKILL_KEYS)
        .agg(F.sum("held").alias("total"))
        .filter("total > 0")
    )
    group_bands = (
        cohort_skills.join(
            quantiles.sum_band_weights(cohort_histogram, COHORT_KEYS), COHORT_KEYS
        )
        .join(skill_bands, [*COHORT_SKILL_KEYS, "band"], "left")
        .withColumn("has_skill", explode(lit([True, False])))
        .withColumn("weight", _skill_presence_weight())
        .filter("weight > 0")
    )
    group_values = (
        quantiles.locate_bands(group_bands, group_keys, rank_selector)
        .join(cohort_histogram, [*COHORT_KEYS, "band"])
        .join(
            skill_histogram.withColumnRenamed("weight", "held"),
            [*COHORT_SKILL_KEYS, "band", "value"],
            "left",
        )
        .withColumn("weight", _skill_presence_weight())
    )
    return quantiles.locate_values(group_values, group_keys, rank_selector)


def compute_premium_measures(
    ranked_salaries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of `locate_salaries_by_skill_presence` into premium measures and any `extra_aggs`.

    Only cohort and skill pairs that have vacancies both with and without the skill are returned.
    """
    conditions = {"with": col("has_skill"), "without": ~col("has_skill")}
    # A median is an integer number of half cents, so the downstream arithmetic is exact.
    medians = ranked_salaries.groupBy(*COHORT_SKILL_KEYS).agg(
        *(
            F.max(when(condition, col("size"))).alias(f"vacancies_{group}_skill")
            for group, condition in conditions.items()
        ),
        *(
            (quantiles.interpolate_quantile(0.5, condition) * 2)
            .cast("bigint")
            .alias(group)
            for group, condition in conditions.items()
        ),
        *extra_aggs,
    )
    difference = col("with") - col("without")
    return medians.filter(difference.isNotNull()).withColumns(
        {
            "median_salary_with_skill": col("with") / 200,
            "median_salary_without_skill": col("without") / 200,
            "salary_premium_abs": safe_divide(difference, lit(200), 2).cast("double"),
            "salary_premium_pct": share(difference, "without"),
        }
    )


def _build_banded_histogram(
    vacancies: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return quantiles.with_band(
        quantiles.build_histogram(vacancies, group_keys, col("cents")), SALARY_BAND_BITS
    )


def _skill_presence_weight() -> Column:
    skill_weight = zeroifnull("held")
    return when(col("has_skill"), skill_weight).otherwise(col("weight") - skill_weight)
