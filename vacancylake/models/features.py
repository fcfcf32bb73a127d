"""Shared model utilities: the train/test split and hashed token features.

Feature hashing needs no vocabulary, so nothing is fitted on held-out rows and unseen values need no special handling.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    lower,
    sort_array,
    transform,
    when,
)

from vacancylake.functions.text import words
from vacancylake.sources.tables import StoreTables

# Every fifth labelled vacancy, by id, is held out for model evaluation.
_HOLD_OUT_EVERY = 5


def row_use(label: Column, unlabelled_split: str | None = None) -> Column:
    """Assign each vacancy to the `train` or `test` split, or to `unlabelled_split` if its label is null."""
    is_held_out = col("vacancy_id") % _HOLD_OUT_EVERY == 0
    return (
        when(label.isNull(), unlabelled_split)
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("row_use")
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return examples.filter(col("row_use") == "train")


def with_skill_ids(vacancies: DataFrame, tables: StoreTables) -> DataFrame:
    """Add each vacancy's sorted `skill_ids`, or an empty array if it has no skill links."""
    skills_by_vacancy = tables.vacancy_skills.groupBy("vacancy_id").agg(
        sort_array(collect_set("skill_id")).alias("skill_ids")
    )
    joined = vacancies.join(skills_by_vacancy.hint("merge"), "vacancy_id", "left")
    return joined.withColumn("skill_ids", coalesce("skill_ids", array()))


def value_tokens(*columns: str) -> Column:
    """Build one `name=value` token per column, treating null as a separate category."""
    return array(
        *(concat_ws("=", lit(name), col(name).cast("string")) for name in columns)
    )


def item_tokens(label: str, items: Column | str) -> Column:
    """Build one `label=item` token per array element. The prefix distinguishes equal values from different features."""
    return transform(items, lambda item: concat(lit(f"{label}="), item.cast("string")))


def tokenize_lowercase(column: str) -> Column:
    """Split text in any script into lowercase words. Null input gives an empty array."""
    return words(lower(coalesce(column, lit(""))))


def with_hashed_features(examples: DataFrame, hash_bits: int) -> DataFrame:
    """Add `features`, a binary vector hashed from the `tokens` column."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=1 << hash_bits, binary=True
    ).transform(examples)
