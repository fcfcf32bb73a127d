"""Index licence templates as sparse TF-IDF vectors and join on term to compute cosine similarity with passages.

Terms used by fewer licences get higher weights, which is what distinguishes similar licences.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from vacancylake.functions.columns import let
from vacancylake.llm.batches import pickle_by_value
from vacancylake.sources.tables import create_small_table

# Terms are words and version numbers. Version affixes are stripped so that v3.0 and GPLv3 both yield the term 3.
# These patterns behave the same in Python and, with (?U), in Java.
_TERM_PATTERN = r"[^\W_]+(?:\.\d+)?"
_VERSION_AFFIX_PATTERN = r"(?:\b|(?<=gpl))v(?=\d)|(?<=\d)\.0\b"

_MAX_TEMPLATE_TERMS = 1_000_000

# English stop words occur in nearly every text, so they are useless for prefiltering. This list never affects results.
_STOP_WORDS = "a all and any are as at be by for from in is it not of on or that the this to under with".split()


def terms_of(text: Column) -> Column:
    """Extract the terms of a text, in order and including duplicates."""
    normalised = regexp_replace(lower(text), f"(?U){_VERSION_AFFIX_PATTERN}", " ")
    return regexp_extract_all(normalised, lit(f"(?U){_TERM_PATTERN}"), 0)


class TemplateIndex:
    """Matches passages to `templates` by cosine similarity and term coverage.

    A match needs a similarity of at least `min_cosine` and at least `min_coverage` of the template's terms. With
    `exact_numbers`, it must also contain all the template's numbers, so that licence versions are not confused.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_cosine: float,
        min_coverage: float,
        *,
        exact_numbers: bool,
    ):
        self._min_cosine = min_cosine
        self._min_coverage = min_coverage
        self._exact_numbers = exact_numbers
        self._templates = [
            (
                name,
                Counter(
                    re.findall(
                        _TERM_PATTERN,
                        re.sub(_VERSION_AFFIX_PATTERN, " ", variant.lower()),
                    )
                ),
            )
            for name, variants in templates.items()
            for variant in variants
        ]
        if (
            not 0
            < sum(len(terms) for _, terms in self._templates)
            <= _MAX_TEMPLATE_TERMS
        ):
            raise ValueError(
                f"the templates are broadcast, and must have 1 to {_MAX_TEMPLATE_TERMS} terms"
            )
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term) for name, terms in self._templates for term in terms
            }
        )
        self._unseen_idf = math.log(1 + len(templates)) + 1
        self._idf = {
            term: self._unseen_idf - math.log(1 + count)
            for term, count in doc_freqs.items()
        }
        self._telling = sorted(
            {
                term
                for _, terms in self._templates
                for term in self._telling_terms(terms)
            }
        )

    def may_match(self, text: Column) -> Column:
        """Prefilter that is false only if no part of `text` can match. Arrow checks all terms in one linear pass."""
        pattern = f"(^|[^a-uw-z])({'|'.join(map(re.escape, self._telling))})"

        def contains_signature_term(texts: pa.Array) -> pa.Array:
            return pc.match_substring_regex(texts, pattern, ignore_case=True)

        return arrow_udf(pickle_by_value(contains_signature_term), "boolean")(text)

    def is_candidate(self, terms: Column) -> Column:
        """Prefilter that is false only if a passage's `terms` match no template. Much cheaper than full scoring."""
        known_terms = F.filter(terms, lambda term: term.isin(list(self._idf)))
        passes_filters = let(
            known_terms,
            lambda known: self._may_reach_cosine(terms, known)
            & self._covers_a_template(known),
        )
        return exists(terms, lambda term: term.isin(self._telling)) & passes_filters

    def matches(self, passages: DataFrame) -> DataFrame:
        """Return a row per match of a passage's `terms`: its other columns plus `license`, `cosine` and `strength`."""
        spark = passages.sparkSession
        passage_cols = passages.drop("terms").columns
        weight = (1 + log("count")) * coalesce("idf", lit(self._unseen_idf))
        known_term = when(
            col("idf").isNotNull(), struct("term", weight.alias("weight"))
        )
        vectors = (
            passages.select(*passage_cols, explode("terms").alias("term"))
            .groupBy(*passage_cols, "term")
            .count()
            .join(
                broadcast(
                    create_small_table(
                        spark, self._idf.items(), "term string, idf double"
                    )
                ),
                "term",
                "left",
            )
            .groupBy(*passage_cols)
            .agg(
                sqrt(F.sum(weight * weight)).alias("norm"),
                collect_list(known_term).alias("known"),
            )
        )
        template_fields = (
            "template int, license string, length double, needed int, numbers int"
        )
        schema = (
            f"term string, unit_weight double, is_number boolean, {template_fields}"
        )
        postings = create_small_table(spark, self._postings(), schema)
        cosine = F.round(F.sum(expr("weight * unit_weight / norm")), 9).alias("cosine")
        is_covered = (F.count("*") >= col("needed")) & (
            count_if("is_number") >= col("numbers")
        )
        return (
            vectors.select(*passage_cols, "norm", inline("known"))
            .join(broadcast(postings), "term")
            .groupBy(
                *passage_cols, "template", "license", "length", "needed", "numbers"
            )
            .agg(cosine, is_covered.alias("is_covered"))
            .filter((col("cosine") >= self._min_cosine) & col("is_covered"))
            .select(
                *passage_cols,
                "license",
                "cosine",
                F.round(col("cosine") * col("length"), 6).alias("strength"),
            )
        )

    def _may_reach_cosine(self, terms: Column, known_terms: Column) -> Column:
        """Check whether an upper bound on the passage's cosine similarity reaches `min_cosine`.

        The bound is the fraction of the passage's norm that comes from `known_terms`, those in any template.
        Relative to the maximum IDF, every other term has a weight of at least 1, and the known terms
        contribute most when they are equally frequent.
        """
        num_distinct = size(array_distinct(known_terms))
        known_sq_norm = (
            num_distinct * (1 + log(try_divide(size(known_terms), num_distinct))) ** 2
        )
        unknown_sq_norm = size(array_distinct(terms)) - num_distinct
        return known_sq_norm >= self._min_cosine**2 * (known_sq_norm + unknown_sq_norm)

    def _covers_a_template(self, known_terms: Column) -> Column:
        requirements = [
            {
                "terms": list(terms),
                "telling": self._telling_terms(terms),
                "needed": self._terms_needed(terms),
            }
            for _, terms in self._templates
        ]
        schema = "array<struct<terms array<string>, telling array<string>, needed int>>"
        templates = from_json(lit(json.dumps(requirements)), schema)

        def covers_any(terms: Column) -> Column:
            return exists(
                templates,
                lambda template: arrays_overlap(terms, template["telling"])
                & (
                    size(array_intersect(template["terms"], terms))
                    >= template["needed"]
                ),
            )

        return let(array_distinct(known_terms), covers_any)

    def _telling_terms(self, terms: Counter) -> list[str]:
        """Return a template's signature terms: enough of its likely rarest terms that any match must contain one."""
        by_rarity = sorted(terms, key=lambda term: (term in _STOP_WORDS, -len(term)))
        return by_rarity[: len(terms) - self._terms_needed(terms) + 1]

    def _postings(self) -> list[tuple]:
        postings = []
        for template_id, (name, terms) in enumerate(self._templates):
            weights = {
                term: (1 + math.log(count)) * self._idf[term]
                for term, count in terms.items()
            }
            norm, num_numeric = math.hypot(*weights.values()), sum(
                term[0].isdigit() for term in terms
            )
            template = (
                template_id,
                name,
                norm,
                self._terms_needed(terms),
                num_numeric if self._exact_numbers else 0,
            )
            postings += [
                (term, weight / norm, term[0].isdigit(), *template)
                for term, weight in weights.items()
            ]
        return postings

    def _terms_needed(self, terms: Counter) -> int:
        return math.ceil(len(terms) * self._min_coverage)
