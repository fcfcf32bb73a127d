"""Role and seniority classifiers trained on stored vacancies, for postings that rules cannot classify.

Both models are naive Bayes over hashed tokens. Fitting is a single aggregation over the training
rows, and the model's size is fixed by the number of classes and hash buckets.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    concat,
    exp,
    flatten,
    floor,
    left,
    lit,
    log2,
    nullif,
    right,
    size,
    sqrt,
    transform,
)

from vacancylake.functions.columns import let
from vacancylake.marts.population import get_all_vacancies, with_role_names, with_salary
from vacancylake.models.features import (
    with_hashed_features,
    item_tokens,
    tokenize_lowercase,
    row_use,
    filter_training_rows,
    value_tokens,
    with_skill_ids,
)
from vacancylake.sources.tables import StoreTables, spread
from vacancylake.vocabulary import UNKNOWN

_HASH_BITS = 16

# Far below the default of 1, because it is added to every hash bucket and most buckets are empty.
_SMOOTHING = 0.005


def predict_roles(tables: StoreTables) -> DataFrame:
    """Predict each vacancy's role from its title and description only, with a confidence score."""
    vacancies = spread(
        get_all_vacancies(tables).select(
            "vacancy_id", "role_id", "title", "description_text"
        )
    )
    labelled = with_role_names(vacancies, tables).withColumn(
        "row_use", row_use(col("role_code"))
    )
    tokens = concat(
        item_tokens("title", tokenize_lowercase("title")),
        item_tokens(
            "stem",
            flatten(transform(tokenize_lowercase("title"), _word_prefix_and_suffix)),
        ),
        tokenize_lowercase("description_text"),
    )
    predictions = _fit_predict(
        labelled.withColumn("tokens", tokens),
        "role_code",
        _get_class_labels(labelled, "role_code"),
    )
    return predictions.select(
        "vacancy_id",
        "row_use",
        "role_code",
        col("predicted").alias("predicted_role"),
        "confidence",
    )


def predict_levels(tables: StoreTables) -> DataFrame:
    """Predict each vacancy's seniority level from its description, role, employment type, salary and skills.

    The title is excluded to avoid label leakage: it states the level in most labelled rows and in no unlabelled ones.
    """
    columns = [
        "vacancy_id",
        "role_id",
        "seniority_level",
        "employment_type",
        "description_text",
    ]
    split = row_use(nullif("seniority_level", lit(UNKNOWN)), "unlabeled")
    labelled = spread(get_all_vacancies(tables).select(*columns)).withColumn(
        "row_use", split
    )
    tokens = concat(
        value_tokens("role_id", "employment_type", "pay_step"),
        item_tokens("skill", "skill_ids"),
        tokenize_lowercase("description_text"),
    )
    examples = (
        with_skill_ids(with_salary(labelled, tables), tables)
        .withColumn("pay_step", floor(log2(col("cents") + 1) * 3))
        .withColumn("tokens", tokens)
    )
    predictions = _fit_predict(
        examples, "seniority_level", _get_class_labels(labelled, "seniority_level")
    )
    return predictions.select(
        "vacancy_id",
        "row_use",
        "seniority_level",
        col("predicted").alias("predicted_level"),
    )


def _word_prefix_and_suffix(word: Column) -> Column:
    """Return a word's four-character prefix and suffix. A typo usually affects only one of them."""
    return array(left(word, lit(4)), right(word, lit(4)))


def _get_class_labels(labelled: DataFrame, label: str) -> list[str]:
    """Collect the sorted distinct training labels. The result is bounded by the number of stored roles or levels."""
    return sorted(
        row[label]
        for row in filter_training_rows(labelled).select(label).distinct().collect()
    )


def _fit_predict(examples: DataFrame, label: str, classes: list[str]) -> DataFrame:
    """Fit on the training rows and add `predicted` and `confidence` to all rows. Both are null without training data."""
    if not classes:
        return examples.withColumns(
            {
                "predicted": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    class_names = lit(classes)
    featurized = with_hashed_features(examples, _HASH_BITS)
    training = filter_training_rows(featurized).select(
        "features", (array_position(class_names, col(label)) - 1).alias("label")
    )
    predictions = NaiveBayes(smoothing=_SMOOTHING).fit(training).transform(featurized)
    return predictions.withColumns(
        {
            "predicted": class_names[col("prediction").cast("int")],
            "confidence": _confidence(),
        }
    )


def _confidence() -> Column:
    """Return the probability of the predicted class, with temperature scaling based on the token count.

    Naive Bayes treats correlated words as independent evidence, so its unscaled probability is almost always 1.
    """
    temperature = sqrt(size("tokens") + 1)

    def max_softmax_probability(scores: Column) -> Column:
        weights = transform(
            scores, lambda score: exp((score - array_max(scores)) / temperature)
        )
        return 1 / aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    return let(vector_to_array(col("rawPrediction")), max_softmax_probability)
