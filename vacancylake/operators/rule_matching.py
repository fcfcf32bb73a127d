"""Matches texts against a table of whole-word rules.

Testing every rule against every text would need a cross join. Instead, each rule is indexed by the
longest word of its term, and a text is tested only against rules indexed by one of its words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.functions.terms import contains_term, searchable, tokens

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 96

# The index words of a large rule table are hashed into this many slots to bound the size of the broadcast filter.
_FILTER_SLOTS = 1 << 22


def match_rules(
    texts: DataFrame,
    keys: Sequence[str],
    rules: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return one row per text and matching rule of the same `kind`.

    `texts` has `keys`, which identify a row, `kind` and `text`. `rules` has `rule_id`, `kind`,
    `code`, `term` and `later_term`. The result has the columns of both, with `text` and the terms
    in searchable form. Rules are broadcast if their measured size is within `broadcast_limit`.
    Otherwise, the join shuffles individual words instead of full texts, prefiltered to possible matches.
    """
    indexed_rules = rules.select(
        "rule_id",
        "kind",
        "code",
        searchable("term").alias("term"),
        searchable("later_term").alias("later_term"),
    ).withColumn("word", _longest(tokens("term")))
    normalized_texts = texts.withColumn(
        "text", with_pushdown_barrier(searchable("text"))
    )
    words = normalized_texts.withColumn("word", explode(tokens("text")))

    if _size_in_bytes(indexed_rules) <= broadcast_limit:
        candidates = words.join(broadcast(indexed_rules), ["kind", "word"])
    else:
        slot = pmod(xxhash64("kind", "word"), lit(_FILTER_SLOTS)).alias("slot")
        rule_slots = broadcast(indexed_rules.select(slot).distinct())
        candidate_words = (
            words.select(*keys, "kind", "word", slot)
            .join(rule_slots, "slot", "left_semi")
            .drop("slot")
        )
        candidates = candidate_words.join(indexed_rules, ["kind", "word"]).join(
            normalized_texts, [*keys, "kind"]
        )
    return candidates.filter(rule_matches(col("text"))).drop("word")


def rule_matches(text: Column) -> Column:
    """Return whether the rule in a `match_rules` row matches `text`, which must be in searchable form."""
    return contains_term(text, col("term"), col("later_term"))


def _longest(words: Column) -> Column:
    return array_max(
        transform(words, lambda word: struct(length(word), word.alias("word")))
    )["word"]


def _size_in_bytes(indexed_rules: DataFrame) -> int:
    row_size = octet_length(concat_ws("", *indexed_rules.columns)) + _ROW_OVERHEAD_BYTES
    return indexed_rules.select(F.sum(row_size)).first()[0] or 0
