"""Propose new skill rules for listed terms that no existing rule matches.

Aliases are detected from co-occurrence. When an alias is listed, its canonical skill is absent from
the list, but the description mentions that skill at about the same rate as any listed skill. A term
that is only related tends to be listed together with the skill. Each (term, skill) pair is scored by
the likelihood ratio of its vacancies under the alias hypothesis versus chance. Spelling similarity
sets the prior odds, so a typo needs less evidence than a translation.
Typos may be listed together with the correct spelling, so their co-listing rate is estimated from the data.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    lower,
    overlay,
    sequence,
    transform,
    when,
    zeroifnull,
)

from vacancylake.concurrency import run_concurrently
from vacancylake.insights.dictionary import get_latest_listings
from vacancylake.operators.groups import get_first_per_group, get_last_per_group
from vacancylake.operators.ids import assign_surrogate_ids
from vacancylake.operators.rule_matching import match_rules
from vacancylake.records.attributes import SEARCH_TEXTS
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import spread

# Probability that a list contains the same skill twice under two valid names.
_DUPLICATE_LISTING_RATE = 0.01

# Per-letter multiplier on the odds that a term within one edit of a known spelling is a typo of it.
_TYPO_ODDS_PER_LETTER = 3.0

# Discounts short words, which are within one edit of too many others for a match to be informative.
_TYPO_LENGTH_OFFSET = 2


def propose_aliases(
    records: DataFrame, skills: DataFrame, rules: DataFrame, min_confidence: float = 0.9
) -> DataFrame:
    """Return proposed rules with the `taxonomy_rules` schema, plus evidence columns and `confidence`."""
    text_columns = [
        SEARCH_TEXTS[f"{source}_text"]().alias(source)
        for source in ("listed", "mentioned")
    ]
    with ScratchSpace(records.sparkSession) as scratch:
        known_spellings, listings = scratch.keep_all(
            _get_known_spellings(skills, rules),
            get_latest_listings(records, *text_columns, also=("description_text",)),
        )
        unknown_terms, occurrences = scratch.keep_all(
            _find_unknown_terms(listings, known_spellings),
            _find_skill_occurrences(listings, known_spellings),
        )
        candidates = materialize(
            _build_candidate_evidence(
                listings, unknown_terms, occurrences, known_spellings
            ),
            "aliases",
        )
        scored = candidates.withColumn(
            "log_odds",
            _log_odds(
                **_compute_global_stats(
                    listings, occurrences, known_spellings, candidates
                )
            ),
        )

    best_matches = get_last_per_group(
        _with_confidence(scored), ["term"], ["log_odds", "code"]
    )
    labels = get_first_per_group(
        _get_known_spellings(skills, rules), ["code"], ["rule_id"]
    )
    proposals = (
        best_matches.filter(col("confidence") >= min_confidence)
        .join(labels.select("kind", "code", "display_name", "category"), "code")
        .withColumns(
            {
                "rule_id": lit(None).cast("bigint"),
                "later_term": lit(None).cast("string"),
            }
        )
    )
    return assign_surrogate_ids(
        proposals, "rule_id", ["term"], rules.select(col("rule_id").alias("id"))
    ).select(
        *rules.columns,
        "vacancy_count",
        "mentioned_instead",
        "listed_beside",
        "near_spelling",
        "confidence",
    )


def _build_candidate_evidence(
    listings: DataFrame,
    unknown_terms: DataFrame,
    occurrences: DataFrame,
    known_spellings: DataFrame,
) -> DataFrame:
    """Return evidence counts for each (unknown term, skill) pair that co-occurs in a vacancy or is a fuzzy match."""
    cooccurrences = (
        listings.select("record_id", explode("terms").alias("term"))
        .join(unknown_terms, "term", "left_semi")
        .join(occurrences, "record_id")
        .groupBy("term", "code")
        .agg(
            count_if("is_listed").alias("listed_beside"),
            count_if(~col("is_listed")).alias("mentioned_instead"),
        )
    )
    return (
        cooccurrences.join(
            _find_fuzzy_matches(unknown_terms, known_spellings),
            ["term", "code"],
            "full",
        )
        .join(unknown_terms, "term")
        .join(_count_skill_occurrences(occurrences), "code", "left")
        .fillna(0)
    )


def _with_confidence(scored: DataFrame) -> DataFrame:
    """Add `confidence`, a softmax over each term's candidate skills and the null hypothesis of no known skill."""
    term_window = Window.partitionBy("term")
    max_log_odds = greatest(F.max("log_odds").over(term_window), lit(0.0))
    return scored.withColumns(
        {"top": max_log_odds, "weight": exp(col("log_odds") - max_log_odds)}
    ).withColumn(
        "confidence",
        F.round(
            col("weight") / (F.sum("weight").over(term_window) + exp(-col("top"))), 4
        ),
    )


def _get_known_spellings(skills: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the skill rules plus one higher-priority rule for each stored skill name."""
    name_rules = skills.select(
        (-F.abs("id")).alias("rule_id"),
        lit("skill").alias("kind"),
        col("skill_slug").alias("code"),
        col("skill_name").alias("display_name"),
        col("skill_category").alias("category"),
        col("skill_name").alias("term"),
    )
    return rules.filter(col("kind") == "skill").unionByName(
        name_rules, allowMissingColumns=True
    )


def _find_unknown_terms(listings: DataFrame, known_spellings: DataFrame) -> DataFrame:
    """Return each listed term that, taken alone, matches no rule, with its `vacancy_count`."""
    terms = (
        listings.select(explode("terms").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("vacancy_count"))
    )
    matched = match_rules(
        terms.withColumns({"kind": lit("skill"), "text": col("item")}),
        ["item"],
        known_spellings,
    )
    return terms.join(matched, "item", "left_anti").withColumnRenamed("item", "term")


def _find_skill_occurrences(
    listings: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Return one row per vacancy and matched skill, with `is_listed` and `is_mentioned` flags."""
    texts = listings.unpivot(
        "record_id", ["listed", "mentioned"], "place", "text"
    ).withColumn("kind", lit("skill"))
    return (
        match_rules(spread(texts), ["record_id", "place"], known_spellings)
        .groupBy("record_id", "code")
        .agg(
            *(
                bool_or(col("place") == source).alias(f"is_{source}")
                for source in ("listed", "mentioned")
            )
        )
    )


def _count_skill_occurrences(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("code").agg(
        count_if("is_listed").alias("ever_listed"),
        count_if(~col("is_listed")).alias("ever_only_mentioned"),
    )


def _find_fuzzy_matches(
    unknown_terms: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Match unknown terms to skills that have a spelling within Levenshtein distance 1.

    Uses symmetric deletion: two such strings become equal after deleting at most one character from
    each, so joining on the deletion variants avoids a cross join of terms and spellings.
    """

    def explode_deletion_variants(column: str) -> Column:
        positions = sequence(lit(1), length(column) + 1)
        variants = transform(
            positions, lambda position: overlay(column, lit(""), position, 1)
        )
        return explode(array_distinct(variants)).alias("variant")

    # Exclude one-letter names, since a single edit can replace the entire name.
    is_fuzzy_matchable = col("later_term").isNull() & (length("term") > 1)
    spellings = known_spellings.filter(is_fuzzy_matchable).select(
        "code", lower("term").alias("spelling")
    )
    is_within_max_length = (
        length("term") <= spellings.select(F.max(length("spelling"))).scalar() + 1
    )
    return (
        unknown_terms.filter(is_within_max_length)
        .select("term", explode_deletion_variants("term"))
        .join(spellings.select("*", explode_deletion_variants("spelling")), "variant")
        .filter(levenshtein("term", "spelling") <= 1)
        .groupBy("term", "code")
        .agg(F.min("spelling").alias("near_spelling"))
    )


def _compute_global_stats(
    listings: DataFrame,
    occurrences: DataFrame,
    known_spellings: DataFrame,
    candidates: DataFrame,
) -> dict[str, float]:
    """Compute the four dataset-level statistics passed to `_log_odds`."""

    def smoothed_rate(successes: Column, trials: Column) -> Column:
        return (zeroifnull(successes) + 1) / (zeroifnull(trials) + 2)

    typos = candidates.filter(col("near_spelling").isNotNull())
    stat_queries = {
        "vacancies": listings.select(count("*")),
        "skills": known_spellings.select(count_distinct("code")),
        "echo_rate": occurrences.filter("is_listed").select(
            smoothed_rate(count_if("is_mentioned"), count("*"))
        ),
        "typo_beside_rate": typos.select(
            smoothed_rate(F.sum("listed_beside"), F.sum("vacancy_count"))
        ),
    }
    rows = run_concurrently(
        candidates.sparkSession,
        {name: query.first for name, query in stat_queries.items()},
    )
    return {name: row[0] for name, row in rows.items()}


def _log_odds(
    vacancies: int, skills: int, echo_rate: float, typo_beside_rate: float
) -> Column:
    """Return the log odds that a term is an alias of the candidate skill versus no known skill."""
    listed_rate = (col("ever_listed") + 0.5) / (vacancies + 2)
    mentioned_rate = (col("ever_only_mentioned") + 0.5) / (vacancies + 2)
    co_listing_rate = when(
        col("near_spelling").isNull(), _DUPLICATE_LISTING_RATE
    ).otherwise(typo_beside_rate)
    absent_count = (
        col("vacancy_count") - col("listed_beside") - col("mentioned_instead")
    )
    typo_prior = (length("near_spelling") - _TYPO_LENGTH_OFFSET) * math.log(
        _TYPO_ODDS_PER_LETTER
    )
    # Without a fuzzy match, the prior gives about even odds to some known skill and to none.
    return (
        coalesce(typo_prior, lit(-math.log1p(skills)))
        + col("listed_beside") * log(co_listing_rate / listed_rate)
        + col("mentioned_instead")
        * log((1 - co_listing_rate) * echo_rate / mentioned_rate)
        + absent_count
        * log(
            (1 - co_listing_rate) * (1 - echo_rate) / (1 - listed_rate - mentioned_rate)
        )
    )
