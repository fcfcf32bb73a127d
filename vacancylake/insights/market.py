"""Job market aggregations by location, employer and month, plus salary disclosure bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    month,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from vacancylake.functions.numbers import share, share_difference
from vacancylake.marts.demand import Demand
from vacancylake.marts.pay import summarize_salaries
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_SKILL_KEYS,
    COHORT_SKILL_CODE_COLUMNS,
    SKILL_NAME_COLUMNS,
    get_active_vacancies,
    employer,
    join_skill_links,
    with_role_and_skill_names,
    with_role_names,
    with_salary,
    with_skill_names,
)
from vacancylake.operators.quantiles import build_histogram
from vacancylake.sources.tables import StoreTables
from vacancylake.vocabulary import ENTRY_LEVELS

_CUBE_DIMENSIONS = ["role_code", "source_name", "country", "work_format"]
_LOCATION_COLUMNS = ["country", "city"]


def overview_cube(tables: StoreTables) -> DataFrame:
    """Compute vacancy count and exact median salary by role, source, country and work format, with all subtotals.

    The 16 grouping sets are rolled up from the finest-grained salary histogram rather than from the vacancy rows.
    """
    base_histogram = build_histogram(
        with_salary(get_active_vacancies(tables), tables),
        ["role_id", *_CUBE_DIMENSIONS[1:]],
        col("cents"),
    )
    bitmasks = {
        name: 1 << position for position, name in enumerate(reversed(_CUBE_DIMENSIONS))
    }
    labels = {
        name: when(col("rolled_up").bitwiseAND(bitmask) > 0, "(all)").otherwise(
            col(name)
        )
        for name, bitmask in bitmasks.items()
    }
    keys = ["rolled_up", *_CUBE_DIMENSIONS]
    histogram = (
        with_role_names(base_histogram, tables)
        .withColumn("rolled_up", explode(sequence(lit(0), lit(sum(bitmasks.values())))))
        .withColumns(labels)
    )
    summary = summarize_salaries(
        build_histogram(histogram, keys, col("value"), col("weight")), keys
    )
    return summary.withColumnRenamed("total_vacancies", "vacancy_count").drop(
        "average_salary_mid"
    )


def skills_by_city(tables: StoreTables, rank_limit: int = 10) -> DataFrame:
    """Return the top skills per city, along with their share across all vacancies with a known location."""
    vacancies = get_active_vacancies(tables).filter(
        col("city").isNotNull() & col("country").isNotNull()
    )
    city_totals = vacancies.groupBy(*_LOCATION_COLUMNS).agg(
        count("*").alias("place_size")
    )
    counts = (
        join_skill_links(vacancies, tables)
        .groupBy(*_LOCATION_COLUMNS, "skill_id")
        .agg(count("*").alias("vacancy_count"))
    )
    market_shares = (
        counts.groupBy("skill_id")
        .agg(F.sum("vacancy_count").alias("market_count"))
        .select(
            "skill_id",
            share("market_count", vacancies.select(count("*")).scalar()).alias(
                "market_share"
            ),
        )
    )
    rank_window = Window.partitionBy(*_LOCATION_COLUMNS).orderBy(
        desc("vacancy_count"), "skill_name", "skill_slug"
    )
    return (
        counts.join(with_skill_names(market_shares, tables), "skill_id")
        .withColumn("skill_rank", row_number().over(rank_window))
        .filter(col("skill_rank") <= rank_limit)
        .join(city_totals, _LOCATION_COLUMNS)
        .select(
            *_LOCATION_COLUMNS,
            *SKILL_NAME_COLUMNS,
            "vacancy_count",
            share("vacancy_count", "place_size").alias("vacancy_share"),
            "market_share",
            col("skill_rank").cast("bigint"),
        )
    )


def momentum(tables: StoreTables) -> DataFrame:
    """Compute the monthly share, three-month rolling share and month-over-month change per role and skill."""
    demand = Demand.of(tables)
    time_series = (
        demand.counts(["role_id", "month_start"])
        .groupBy("role_id", "skill_id")
        .agg(
            map_from_entries(
                collect_list(struct("month_start", "vacancy_count"))
            ).alias("by_month")
        )
    )
    # Join to every month in which the role had vacancies, to zero-fill months with no mention of the skill.
    monthly_counts = time_series.join(
        demand.sizes(["role_id", "month_start"]), "role_id"
    ).withColumns(
        {
            "vacancy_count": zeroifnull(try_element_at("by_month", "month_start")),
            "month_no": year("month_start") * 12 + month("month_start"),
        }
    )
    month_window = Window.partitionBy("role_id", "skill_id").orderBy("month_no")
    rolling_3m = month_window.rangeBetween(-2, 0)
    previous_month = month_window.rangeBetween(-1, -1)
    metrics = monthly_counts.withColumn(
        "vacancy_share", share("vacancy_count", "group_size")
    ).withColumns(
        {
            "rolling_share": share(
                F.sum("vacancy_count").over(rolling_3m),
                F.sum("group_size").over(rolling_3m),
            ),
            "share_change": share_difference(
                "vacancy_share", F.max("vacancy_share").over(previous_month)
            ),
        }
    )
    return with_role_and_skill_names(metrics, tables).select(
        "role_code",
        "skill_slug",
        "month_start",
        "vacancy_count",
        "vacancy_share",
        "rolling_share",
        "share_change",
    )


def disclosure_bias(tables: StoreTables) -> DataFrame:
    """Compare how often vacancies with and without each skill disclose a comparable salary.

    A gap between the two rates biases the skill's salary premium.
    """
    vacancies = with_salary(get_active_vacancies(tables), tables)
    cohorts = vacancies.groupBy(*COHORT_KEYS).agg(
        count("*").alias("size"), count("cents").alias("priced")
    )
    skill_counts = (
        join_skill_links(vacancies, tables)
        .groupBy(*COHORT_SKILL_KEYS)
        .agg(
            count("*").alias("vacancies_with_skill"),
            count("cents").alias("priced_with_skill"),
        )
    )
    count_without_skill = col("size") - col("vacancies_with_skill")
    return (
        with_role_and_skill_names(
            skill_counts.join(cohorts, COHORT_KEYS).filter(count_without_skill > 0),
            tables,
        )
        .select(
            *COHORT_SKILL_CODE_COLUMNS,
            "vacancies_with_skill",
            count_without_skill.alias("vacancies_without_skill"),
            share("priced_with_skill", "vacancies_with_skill").alias(
                "coverage_with_skill"
            ),
            share(col("priced") - col("priced_with_skill"), count_without_skill).alias(
                "coverage_without_skill"
            ),
        )
        .withColumn(
            "coverage_gap",
            share_difference("coverage_with_skill", "coverage_without_skill"),
        )
    )


def employer_profiles(tables: StoreTables) -> DataFrame:
    """Compute each employer's vacancy count, city count, entry-level share, median salary and top skill.

    Each metric is aggregated to one row per employer before joining on employer, so large
    employers do not skew the joins.
    """
    vacancies = get_active_vacancies(tables).withColumn("employer", employer())
    employer_stats = vacancies.groupBy("employer").agg(
        count_distinct(*_LOCATION_COLUMNS).alias("city_count"),
        count_if(col("seniority_level").isin(*ENTRY_LEVELS)).alias("entry_level_count"),
    )
    salaries = summarize_salaries(
        build_histogram(with_salary(vacancies, tables), ["employer"], col("cents")),
        ["employer"],
    )
    skill_counts = (
        join_skill_links(vacancies, tables)
        .groupBy("employer", "skill_id")
        .agg(count("*").alias("links"))
    )
    top_skills = (
        with_skill_names(skill_counts, tables)
        .groupBy("employer")
        .agg(
            min_by("skill_slug", struct(-col("links"), "skill_slug")).alias("top_skill")
        )
    )
    return (
        employer_stats.join(salaries, "employer")
        .join(top_skills, "employer", "left")
        .select(
            "employer",
            col("total_vacancies").alias("vacancy_count"),
            "city_count",
            share("entry_level_count", "total_vacancies").alias("entry_level_share"),
            "median_salary_mid",
            "top_skill",
        )
    )
