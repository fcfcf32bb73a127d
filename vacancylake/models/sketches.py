"""Approximate aggregates using mergeable sketches. Tasks shuffle one small sketch per group instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    size,
    try_element_at,
    when,
    xxhash64,
)

from vacancylake.functions.times import month_label, vacancy_month
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_SKILL_KEYS,
    COHORT_SKILL_CODE_COLUMNS,
    get_active_vacancies,
    employer,
    get_active_vacancies_with_salary,
    join_skill_links,
    with_role_and_skill_names,
    with_role_names,
    with_skill_names,
)
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables

# The relative rank error of a quantile sketch is at most 1 / _ACCURACY.
_ACCURACY = 2000

# A distribution is represented by the midpoint quantiles of this many equal-frequency bins.
_QUANTILE_GRID_SIZE = 200

# 2^14 HyperLogLog registers give a distinct count a standard error of 0.8%.
_HLL_BITS = 14


def estimate_salary_bands(
    tables: StoreTables, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of the comparable salaries for each role and seniority level."""
    bands = percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], _ACCURACY
    ).alias("bands")
    cohort_stats = (
        get_active_vacancies_with_salary(tables)
        .groupBy(*COHORT_KEYS)
        .agg(count("*").alias("salary_vacancies"), bands)
    )
    return with_role_names(cohort_stats, tables).select(
        "role_code",
        "seniority_level",
        "salary_vacancies",
        *(
            (col("bands")[index] / 100).alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_salary_premium(tables: StoreTables) -> DataFrame:
    """Estimate each skill's salary premium, with a rank error of at most 1% for both medians.

    The distribution without a skill is the cohort's distribution minus the skill's. This at most triples
    the error if the skill appears in no more than half of the cohort. For the few more common skills,
    vacancies without the skill are sketched directly, which takes at most two rows per link of that skill.
    """
    salaries = get_active_vacancies_with_salary(tables).select(
        "vacancy_id", *COHORT_KEYS, "cents"
    )
    quantile_grid = percentile_approx(
        "cents",
        [
            (bin_index + 0.5) / _QUANTILE_GRID_SIZE
            for bin_index in range(_QUANTILE_GRID_SIZE)
        ],
        _ACCURACY,
    )
    cohort_stats = salaries.groupBy(*COHORT_KEYS).agg(
        count("*").alias("size"), quantile_grid.alias("cohort_grid")
    )
    skill_links = join_skill_links(salaries, tables)
    skill_stats = skill_links.groupBy(*COHORT_SKILL_KEYS).agg(
        count("*").alias("held"), quantile_grid.alias("skill_grid")
    )
    count_without_skill = col("size") - col("held")
    premium_stats = materialize(
        skill_stats.join(cohort_stats, COHORT_KEYS)
        .filter(count_without_skill > 0)
        .select(
            *COHORT_SKILL_KEYS,
            col("held").alias("vacancies_with_skill"),
            count_without_skill.alias("vacancies_without_skill"),
            col("skill_grid")[_QUANTILE_GRID_SIZE // 2].alias("with"),
            when(col("held") <= count_without_skill, _median_without_skill()).alias(
                "by_difference"
            ),
        ),
        "premium-sides",
    )
    direct_medians = (
        salaries.join(premium_stats.filter(col("by_difference").isNull()), COHORT_KEYS)
        .join(
            tables.vacancy_skills.hint("merge"), ["vacancy_id", "skill_id"], "left_anti"
        )
        .groupBy(*COHORT_SKILL_KEYS)
        .agg(percentile_approx("cents", 0.5, _ACCURACY).alias("direct"))
    )
    median_without_skill = coalesce("by_difference", "direct")
    return with_role_and_skill_names(
        premium_stats.join(direct_medians, COHORT_SKILL_KEYS, "left"), tables
    ).select(
        *COHORT_SKILL_CODE_COLUMNS,
        "vacancies_with_skill",
        "vacancies_without_skill",
        (col("with") / 100).alias("median_salary_with_skill"),
        (median_without_skill / 100).alias("median_salary_without_skill"),
        ((col("with") - median_without_skill) / 100).alias("salary_premium_abs"),
    )


def estimate_distinct_employers(tables: StoreTables) -> DataFrame:
    """Estimate distinct employers per skill and month, merging the monthly sketches for an all-time count."""
    vacancies = get_active_vacancies(tables).select(
        "vacancy_id",
        vacancy_month().alias("month_start"),
        xxhash64(employer()).alias("employer_hash"),
    )
    monthly_sketches = (
        join_skill_links(vacancies, tables)
        .groupBy("skill_id", "month_start")
        .agg(
            count("*").alias("vacancy_count"),
            hll_sketch_agg("employer_hash", _HLL_BITS).alias("employers"),
        )
    )
    period_estimates = (
        monthly_sketches.withColumn(
            "period_label", explode(array(month_label("month_start"), lit("all")))
        )
        .groupBy("skill_id", "period_label")
        .agg(
            F.sum("vacancy_count").alias("vacancy_count"),
            hll_sketch_estimate(hll_union_agg("employers")).alias("estimate"),
        )
    )
    return with_skill_names(period_estimates, tables).select(
        "skill_slug",
        "period_label",
        "vacancy_count",
        least("estimate", "vacancy_count").alias("employer_count"),
    )


def _median_without_skill() -> Column:
    """Binary search `cohort_grid` for the median salary of the vacancies without the skill."""

    def cumulative_weight(
        grid_column: str, weight_column: str, salary: Column
    ) -> Column:
        return size(F.filter(grid_column, lambda point: point <= salary)) * col(
            weight_column
        )

    def search_step(index: Column, stride: Column) -> Column:
        salary = try_element_at("cohort_grid", index + stride)
        weight_without_skill = cumulative_weight(
            "cohort_grid", "size", salary
        ) - cumulative_weight("skill_grid", "held", salary)
        is_below_median = (index + stride < _QUANTILE_GRID_SIZE) & (
            weight_without_skill * 2 < (col("size") - col("held")) * _QUANTILE_GRID_SIZE
        )
        return when(is_below_median, index + stride).otherwise(index)

    strides = lit(
        [1 << power for power in reversed(range(_QUANTILE_GRID_SIZE.bit_length()))]
    )
    return col("cohort_grid")[aggregate(strides, lit(0), search_step)]
