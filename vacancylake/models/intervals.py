"""Bootstrap confidence intervals for salary premiums.

The data is never explicitly resampled. The median of a resample of size n is the empirical quantile at
the middle order statistic of n uniform draws, which follows a Beta distribution. The cost of a replicate
is therefore independent of group size, and only salaries within O(sqrt(n)) ranks of the median are needed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    when,
)

from vacancylake.marts.pay import (
    compute_premium_measures,
    locate_salaries_by_skill_presence,
)
from vacancylake.marts.population import (
    COHORT_SKILL_CODE_COLUMNS,
    with_role_and_skill_names,
)
from vacancylake.sources.tables import StoreTables


def bootstrap_premium_intervals(
    tables: StoreTables,
    confidence_level: float = 0.95,
    num_replicates: int = 1500,
    seed: int = 0,
) -> DataFrame:
    """Return each salary premium with its percentile bootstrap interval. Results are deterministic for a given seed."""
    salary_run = struct("value", (col("below") + col("weight")).alias("last_rank"))
    premiums = compute_premium_measures(
        locate_salaries_by_skill_presence(tables, _bootstrap_rank_bounds),
        sort_array(collect_list(when(col("has_skill"), salary_run))).alias("runs_with"),
        sort_array(collect_list(when(~col("has_skill"), salary_run))).alias(
            "runs_without"
        ),
    )

    # Defined locally so that it is pickled by value and executors don't need this package installed.
    @pandas_udf("array<double>")
    def interval_udf(
        with_skill: pd.DataFrame, without_skill: pd.DataFrame
    ) -> pd.Series:
        def sample_medians(
            rng: np.random.Generator,
            size: int,
            cents: np.ndarray,
            last_ranks: np.ndarray,
        ) -> np.ndarray:
            median_rank = (size + 1) // 2
            lower = rng.beta(median_rank, size - median_rank + 1, num_replicates)
            upper = (
                lower
                if size % 2
                else 1
                - (1 - lower) * rng.random(num_replicates) ** (1 / (size - median_rank))
            )
            positions = np.searchsorted(last_ranks, np.stack([lower, upper]) * size)
            return np.take(cents, positions, mode="clip").mean(axis=0)

        def compute_bounds(group_with: tuple, group_without: tuple) -> np.ndarray:
            rng = np.random.default_rng([seed, group_with[0], group_without[0]])
            differences = sample_medians(rng, *group_with) - sample_medians(
                rng, *group_without
            )
            return (
                np.quantile(
                    differences,
                    [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
                    method="inverted_cdf",
                )
                / 100
            )

        return pd.Series(
            map(
                compute_bounds,
                with_skill.itertuples(index=False),
                without_skill.itertuples(index=False),
            )
        )

    def build_group_struct(group: str) -> Column:
        return struct(
            f"vacancies_{group}_skill", f"runs_{group}.value", f"runs_{group}.last_rank"
        )

    # The rows are few but expensive to process, and Spark would otherwise coalesce them into one task based on size.
    repartitioned = premiums.repartition(
        premiums.sparkSession.sparkContext.defaultParallelism, "skill_id", "role_id"
    )
    return with_role_and_skill_names(
        repartitioned.withColumn(
            "bounds",
            interval_udf(build_group_struct("with"), build_group_struct("without")),
        ),
        tables,
    ).select(
        *COHORT_SKILL_CODE_COLUMNS,
        "vacancies_with_skill",
        "vacancies_without_skill",
        "salary_premium_abs",
        col("bounds")[0].alias("interval_low"),
        col("bounds")[1].alias("interval_high"),
    )


def _bootstrap_rank_bounds(size: Column) -> list[tuple[Column, Column]]:
    """Bound a resampled median's rank to eight standard deviations. Fewer than 1 in 10^13 draws fall outside."""
    half_width = sqrt(size) * 4 + 2
    return [(size / 2 - half_width, size / 2 + half_width)]
