"""Predicts salaries for vacancies that do not list one."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from vacancylake.marts.population import (
    COHORT_KEYS,
    get_active_vacancies,
    employer,
    with_salary,
)
from vacancylake.models.features import (
    with_hashed_features,
    item_tokens,
    row_use,
    filter_training_rows,
    value_tokens,
    with_skill_ids,
)
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables

_HASH_BITS = 16
_RIDGE_PENALTY = 2.0


def predict_salaries(tables: StoreTables) -> DataFrame:
    """Predict each active vacancy's monthly salary from its role, seniority, location, employer, terms and skills.

    The cohort median is the baseline, and a ridge regression on hashed features fits the residuals.
    Both are fitted on the full training set and no other rows. Huber loss limits the influence of
    outliers, such as salaries reported in the wrong unit.
    """
    salary = when(col("salary_mid") > 0, col("salary_mid"))
    categorical_tokens = value_tokens(
        *COHORT_KEYS, "city", "country", "employer", "employment_type", "work_format"
    )
    vacancies = with_skill_ids(
        with_salary(get_active_vacancies(tables), tables), tables
    ).withColumn("employer", employer())
    examples = materialize(
        vacancies.select(
            "vacancy_id",
            row_use(salary, "unpriced"),
            salary.alias("salary_mid"),
            *COHORT_KEYS,
            concat(categorical_tokens, item_tokens("skill", "skill_ids")).alias(
                "tokens"
            ),
        ),
        "pay-examples",
    )

    median_log_salary = percentile_approx(log("salary_mid"), 0.5)
    training_size, global_median = (
        filter_training_rows(examples).select(count("*"), median_log_salary).first()
    )
    cohort_medians = materialize(
        filter_training_rows(examples)
        .groupBy(*COHORT_KEYS)
        .agg(median_log_salary.alias("typical")),
        "typical-pay",
    )
    baseline = coalesce("typical", lit(global_median))
    residuals = examples.join(cohort_medians, COHORT_KEYS, "left").withColumn(
        "label", log("salary_mid") - baseline
    )
    predictions = _fit_predict(
        with_hashed_features(residuals, _HASH_BITS), training_size
    )
    predicted_salary = exp(baseline + col("prediction"))
    return predictions.select(
        "vacancy_id", "row_use", "salary_mid", predicted_salary.alias("predicted_mid")
    )


def _fit_predict(features_df: DataFrame, training_size: int) -> DataFrame:
    """Fit `label` on the training rows and add `prediction` to all rows."""
    if not training_size:
        return features_df.withColumn("prediction", lit(0.0))
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY / training_size,
        standardization=False,
        maxIter=30,
        loss="huber",
    )
    return regression.fit(filter_training_rows(features_df)).transform(features_df)
