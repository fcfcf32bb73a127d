"""Coverage gaps in the classification rules: unlinked mentions, unknown skills and misspelled titles."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    least,
    levenshtein,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
)

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.functions.terms import contains_any, searchable
from vacancylake.functions.text import words
from vacancylake.marts.population import get_all_vacancies, with_skill_names
from vacancylake.operators.groups import get_last_per_group
from vacancylake.operators.rule_matching import match_rules, rule_matches
from vacancylake.operators.sequences import with_rank
from vacancylake.records.fields import cleaned_field, listed_skills
from vacancylake.records.validation import validate
from vacancylake.schemas import LOAD_ORDER, VACANCY_KEY
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables, spread
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Concept, Taxonomy


def tag_texts(tables: StoreTables, rules: DataFrame) -> DataFrame:
    """Match skill `rules` against stored titles and descriptions, and flag skills already linked to the vacancy."""
    texts = spread(
        get_all_vacancies(tables).select("vacancy_id", "title", "description_text")
    ).select(
        "vacancy_id",
        lit("skill").alias("kind"),
        concat_ws(" ", "title", "description_text").alias("text"),
        searchable("title").alias("title"),
    )
    matches = match_rules(texts, ["vacancy_id"], rules).select(
        "vacancy_id",
        col("code").alias("skill_code"),
        "rule_id",
        rule_matches(col("title")).alias("in_title"),
    )
    links = with_skill_names(tables.vacancy_skills, tables).selectExpr(
        "vacancy_id", "skill_slug AS skill_code"
    )
    # Union the links in with a null rule_id, so one shuffle both aggregates the matches and detects existing links.
    return (
        matches.unionByName(links, allowMissingColumns=True)
        .groupBy("vacancy_id", "skill_code")
        .agg(
            F.min("rule_id").alias("first_rule_id"),
            bool_or("in_title").alias("in_title"),
            bool_or(col("rule_id").isNull()).alias("already_linked"),
        )
        .filter(col("first_rule_id").isNotNull())
    )


def get_latest_listings(
    records: DataFrame, *columns: Column, also: tuple[str, ...] = ()
) -> DataFrame:
    """Return `employer`, distinct lowercased `terms` and any `columns` from each vacancy's latest valid record."""
    terms = array_distinct(transform(listed_skills(), lambda skill: lower(skill)))
    employer = lower(cleaned_field("company_name"))
    listings = (
        validate(records, ["skills", *also])
        .filter("is_valid")
        .select(
            *VACANCY_KEY,
            *LOAD_ORDER,
            employer.alias("employer"),
            terms.alias("terms"),
            *columns
        )
    )
    return get_last_per_group(listings, VACANCY_KEY, LOAD_ORDER)


def find_unmatched_terms(
    records: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return listed skills that have no match in the taxonomy, ranked by vacancy count."""
    materialize_terms = partial(materialize, label="terms")
    is_known = contains_any(
        col("term"), (term for skill in taxonomy.skills for term in skill.terms)
    )
    term_counts = (
        get_latest_listings(records)
        .select("employer", explode("terms").alias("term"))
        .filter(~is_known)
        .groupBy("term")
        .agg(
            count("*").alias("vacancy_count"),
            count_distinct("employer").alias("employer_count"),
        )
    )
    return with_rank(
        term_counts, "term_rank", [desc("vacancy_count"), "term"], materialize_terms
    )


def fuzzy_match_roles(
    vacancies: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, max_edits: int = 2
) -> DataFrame:
    """Match each distinct title to a role by minimum Levenshtein distance between word n-grams and role phrases."""
    phrases = [
        (term, role.code) for role in taxonomy.roles for term in _role_phrases(role)
    ]
    # Each extra word costs at least one edit for its space, so longer n-grams cannot match.
    max_ngram_size = max(len(phrase.split()) for phrase, _ in phrases) + max_edits

    def build_ngrams(_: Column, start: Column) -> Column:
        lengths = sequence(lit(1), least(lit(max_ngram_size), size("words") - start))
        return transform(
            lengths, lambda length: array_join(F.slice("words", start + 1, length), " ")
        )

    def score_phrase(precedence: int, phrase: str, code: str) -> Column:
        distances = transform(
            "runs", lambda ngram: levenshtein(ngram, lit(phrase), max_edits)
        )
        min_distance = array_min(array_remove(distances, -1)).alias("edit_distance")
        return struct(
            min_distance,
            lit(precedence).alias("precedence"),
            lit(code).alias("role_code"),
        )

    candidates = array(
        *(
            score_phrase(precedence, *phrase)
            for precedence, phrase in enumerate(phrases)
        )
    )
    best_match = array_min(
        F.filter(candidates, lambda candidate: candidate["edit_distance"].isNotNull())
    )
    return (
        vacancies.groupBy("title")
        .agg(count("*").alias("vacancy_count"))
        .withColumn("words", transform(words(col("title")), lambda word: lower(word)))
        .withColumn("runs", flatten(transform("words", build_ngrams)))
        .withColumn("best", with_pushdown_barrier(best_match))
        .select("title", "vacancy_count", "best.role_code", "best.edit_distance")
    )


def _role_phrases(role: Concept) -> list[str]:
    """Return a role's display name and single-phrase terms, lowercased and deduplicated."""
    return list(
        dict.fromkeys(
            phrase.lower()
            for phrase in (role.name, *role.terms)
            if isinstance(phrase, str)
        )
    )
