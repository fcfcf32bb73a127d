"""Store health checks: data freshness, salary outliers and mart readiness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from vacancylake.functions.times import vacancy_month
from vacancylake.marts.pay import SALARY_BAND_BITS
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_SKILL_KEYS,
    get_active_vacancies,
    get_active_vacancies_with_salary,
    join_skill_links,
    with_role_and_skill_names,
    with_role_names,
    with_salary,
)
from vacancylake.operators.counts import count_rows_per_frame
from vacancylake.operators.quantiles import exact_quantiles, build_histogram
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables
from vacancylake.vocabulary import ENTRY_LEVELS

_MICROS_PER_HOUR = 3_600_000_000

# Lags are in microseconds, so a band is about a minute wide.
_LAG_BAND_BITS = 26


def compute_freshness(vacancies: DataFrame, stale_after_days: int = 30) -> DataFrame:
    """Compute the last collection time, stale active vacancy count and collection lag for each source.

    Staleness is relative to the latest `collected_at` in the table, not the current time.
    """
    collected_micros = unix_micros("collected_at")
    lag = collected_micros - unix_micros("published_at")
    age = vacancies.select(F.max(collected_micros)).scalar() - collected_micros
    totals = (
        vacancies.withColumn(
            "is_stale",
            col("is_active") & (age > stale_after_days * 24 * _MICROS_PER_HOUR),
        )
        .groupBy("source_name")
        .agg(
            count("*").alias("vacancy_count"),
            F.max("collected_at").alias("last_collected_at"),
            count_if("is_stale").alias("stale_active"),
            count_if(lag.isNull()).alias("undated"),
            F.max(lag).alias("max_lag"),
        )
    )
    lag_histogram = build_histogram(vacancies, ["source_name"], lag)
    medians = exact_quantiles(
        lag_histogram, ["source_name"], {"median_lag": 0.5}, _LAG_BAND_BITS
    )
    return (
        totals.join(medians, "source_name", "left")
        .withColumns(
            {
                f"{name}_hours": col(name) / _MICROS_PER_HOUR
                for name in ("median_lag", "max_lag")
            }
        )
        .drop("median_lag", "max_lag")
    )


def find_salary_outliers(tables: StoreTables, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return comparable salaries more than `iqr_multiplier` interquartile ranges outside their cohort's quartiles."""
    salaries = get_active_vacancies_with_salary(tables)
    histogram = build_histogram(salaries, COHORT_KEYS, col("cents"))
    quartiles = exact_quantiles(
        histogram, COHORT_KEYS, {"q1": 0.25, "q3": 0.75}, SALARY_BAND_BITS
    )
    # Materialize the quartiles so Spark knows they are small enough to broadcast and avoids shuffling salaries by cohort.
    quartiles = materialize(with_role_names(quartiles, tables), "quartiles")
    # Quartiles in cents are multiples of 0.25, so the default thresholds are exactly representable as doubles.
    margin = (col("q3") - col("q1")) * iqr_multiplier
    side = when(col("cents") < col("q1") - margin, "low").when(
        col("cents") > col("q3") + margin, "high"
    )
    return (
        salaries.join(quartiles, COHORT_KEYS)
        .filter(side.isNotNull())
        .select(
            "vacancy_id",
            "role_code",
            "seniority_level",
            "salary_mid",
            (col("q1") / 100).alias("q1"),
            (col("q3") / 100).alias("q3"),
            side.alias("side"),
        )
    )


def readiness(tables: StoreTables) -> DataFrame:
    """Return the row count and status for `job_roles`, each reporting mart and three overall checks."""
    datasets = {"job_roles": tables.job_roles} | _build_mart_keys(tables)
    counts = (
        count_rows_per_frame(datasets, "dataset", "rows")
        .groupBy()
        .pivot("dataset", list(datasets))
        .sum("rows")
    )
    role_count, top_skills_count, trend_count, premium_count, junior_count = (
        col(name) for name in datasets
    )

    def build_check(name: str, row_count: Column, status_if_empty: str) -> Column:
        status = when(row_count > 0, "success").otherwise(status_if_empty)
        return struct(
            lit(name).alias("check_name"),
            row_count.alias("row_count"),
            status.alias("status"),
        )

    checks = [
        *(build_check(name, col(name), "warning") for name in datasets),
        build_check(
            "database",
            when(role_count > 0, role_count).otherwise(top_skills_count),
            "error",
        ),
        build_check(
            "analytics_views", top_skills_count + trend_count + premium_count, "success"
        ),
        build_check("sample_data", top_skills_count + junior_count, "warning"),
    ]
    return counts.select(inline(array(*checks)))


def _build_mart_keys(tables: StoreTables) -> dict[str, DataFrame]:
    """Build a DataFrame with each reporting mart's row count, joining skill links once and skipping medians and ranks."""
    vacancies = with_salary(get_active_vacancies(tables), tables)
    by_month = join_skill_links(vacancies, tables).groupBy(
        vacancy_month().alias("month_start"), *COHORT_SKILL_KEYS
    )
    monthly = materialize(
        with_role_and_skill_names(by_month.agg(count("cents").alias("priced")), tables),
        "mart-keys",
    )
    cohort_skills = monthly.groupBy(*COHORT_SKILL_KEYS).agg(
        F.sum("priced").alias("holders")
    )
    cohorts = with_role_names(
        vacancies.groupBy(*COHORT_KEYS).agg(count("cents").alias("priced")), tables
    )
    return {
        "top_skills_by_role": cohort_skills,
        "skills_trend_monthly": monthly,
        "skill_salary_premium": cohort_skills.join(cohorts, COHORT_KEYS).filter(
            col("holders").between(1, col("priced") - 1)
        ),
        "junior_roles_overview": cohorts.filter(
            col("seniority_level").isin(*ENTRY_LEVELS)
        ),
    }
