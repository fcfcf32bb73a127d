"""Estimate each skill's effect on salary, controlling for role, seniority level and all other skills.

The model is a ridge regression of log salary with an unpenalized intercept per cohort. Spark aggregates
vacancies into sufficient statistics per cohort, skill and skill pair, whose size depends on the dictionary
rather than the data volume. The resulting normal equations are solved with the conjugate gradient method.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from vacancylake.concurrency import run_concurrently
from vacancylake.marts.population import (
    COHORT_KEYS,
    COHORT_SKILL_KEYS,
    get_active_vacancies_with_salary,
    join_skill_links,
    with_skill_names,
)
from vacancylake.operators.itemsets import count_cooccurrences, build_weighted_baskets
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import StoreTables, create_small_table

# Maximum number of skill pairs collected to the driver. Above this, each iteration joins the pairs table instead.
MAX_LOCAL_PAIRS = 2_000_000

_TOLERANCE = 1e-13

# A linear operator: a matrix represented by its matrix-vector product.
Product = Callable[[np.ndarray], np.ndarray]


def estimate_adjusted_premiums(
    tables: StoreTables, penalty: float = 1.0, max_local_pairs: int = MAX_LOCAL_PAIRS
) -> DataFrame:
    """Estimate each skill's `pay_factor`, where 1.05 means a 5% higher salary, all else being equal."""
    if penalty <= 0:
        raise ValueError("without a positive penalty the fit need not be unique")
    spark = tables.vacancies.sparkSession
    vacancies_with_salary = (
        get_active_vacancies_with_salary(tables)
        .where(col("cents") > 0)
        .withColumn("log_pay", log("salary_mid"))
    )
    links = join_skill_links(vacancies_with_salary, tables)
    cohort_stats = vacancies_with_salary.groupBy(*COHORT_KEYS).agg(
        count("*").alias("size"), avg("log_pay").alias("mean")
    )
    skill_stats = links.groupBy(*COHORT_SKILL_KEYS).agg(
        count("*").alias("held"), F.sum("log_pay").alias("paid")
    )

    with ScratchSpace(spark) as scratch:
        pairs = count_cooccurrences(
            build_weighted_baskets(links, "vacancy_id", "skill_id")
        )
        aggregates = run_concurrently(
            spark,
            {
                "cells": skill_stats.join(cohort_stats, COHORT_KEYS).toArrow,
                "pairs": partial(scratch.keep, pairs),
            },
        )
        skill_effects = _fit_skill_effects(
            aggregates["cells"].to_pandas(),
            aggregates["pairs"],
            penalty,
            max_local_pairs,
        )

    factors = create_small_table(
        spark,
        skill_effects.itertuples(),
        "skill_id bigint, vacancy_count bigint, pay_factor double",
    )
    return with_skill_names(factors, tables).select(
        "skill_slug", "vacancy_count", "pay_factor"
    )


def _fit_skill_effects(
    stats: pd.DataFrame, pairs: DataFrame, penalty: float, max_local_pairs: int
) -> pd.DataFrame:
    """Return each skill's vacancy count and fitted pay factor. Centring within cohorts eliminates their intercepts."""
    stats = stats.sort_values(COHORT_SKILL_KEYS)
    skill_idx, skill_ids = pd.factorize(stats["skill_id"])
    cohort_idx = stats.groupby(COHORT_KEYS).ngroup().to_numpy()
    link_counts, cohort_sizes, log_pay_sums, log_pay_means = (
        stats[name].to_numpy(float) for name in ("held", "size", "paid", "mean")
    )
    cooccurrence_matvec = _build_cooccurrence_operator(
        pairs, skill_ids, max_local_pairs
    )

    def normal_matvec(vector: np.ndarray) -> np.ndarray:
        cohort_means = np.bincount(
            cohort_idx, vector[skill_idx] * link_counts / cohort_sizes
        )
        return (
            cooccurrence_matvec(vector)
            - np.bincount(skill_idx, cohort_means[cohort_idx] * link_counts)
            + penalty * vector
        )

    vacancy_counts = np.bincount(skill_idx, link_counts)
    coefficients = _solve_conjugate_gradient(
        normal_matvec,
        np.bincount(skill_idx, log_pay_sums - link_counts * log_pay_means),
        vacancy_counts + penalty,
    )
    return pd.DataFrame(
        {
            "vacancy_count": vacancy_counts.astype(np.int64),
            "pay_factor": np.exp(coefficients),
        },
        skill_ids,
    )


def _build_cooccurrence_operator(
    pairs: DataFrame, skill_ids: pd.Index, max_local_pairs: int
) -> Product:
    """Return a function that multiplies a vector by the symmetric skill co-occurrence matrix."""
    transposed = pairs.where(col("first") != col("second")).select(
        "second", "first", "together"
    )
    entries = pairs.union(transposed)
    if pairs.count() <= max_local_pairs:
        local_entries = entries.toArrow().to_pandas().sort_values(["first", "second"])
        row_idx, col_idx = (
            skill_ids.get_indexer(local_entries[name]) for name in ("first", "second")
        )
        return lambda vector: np.bincount(
            row_idx, vector[col_idx] * local_entries["together"]
        )

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        factors = create_small_table(
            pairs.sparkSession,
            zip(skill_ids, vector, strict=True),
            "second bigint, factor double",
        )
        terms = entries.join(factors, "second").groupBy("first")
        row_sums = (
            terms.agg(F.sum(col("together") * col("factor")).alias("total"))
            .toArrow()
            .to_pandas()
        )
        return row_sums.set_index("first")["total"].reindex(skill_ids).to_numpy()

    return distributed_matvec


def _solve_conjugate_gradient(
    matvec: Product, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, using its approximate `diagonal` as a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    # In exact arithmetic this would converge in at most one iteration per unknown.
    for _ in range(10 * len(rhs) + 1):
        if error <= initial_error * _TOLERANCE**2:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError(
        f"the pay effects have not converged: the error fell only from {initial_error} to {error}"
    )
