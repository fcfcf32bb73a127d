"""Cleaning and tokenization of free-text source fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from vacancylake.functions.columns import let
from vacancylake.functions.entities import decode_entities

_TAG = "<[^>]++>"
_WHITESPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]++"

# Quickly skips ASCII letters and the single spaces before them, which make up most of any text.
_SKIP_PLAIN = "(?=[^A-z])(?! [A-z])"

# Non-blank text whose only whitespace is spaces. Invalid UTF-8 reads as U+FFFD, which cleaning writes to the output.
_ALREADY_CLEAN = r"\A *+(?!\z)(?:[ -~]+|[^\x00-\x7f\ufffd\p{IsWhite_Space}]+)*+\z"


def clean_texts(texts: Column) -> Column:
    """Clean each string in an array: decode HTML entities, collapse tags and whitespace to single spaces, and trim.

    Empty results become null. Decoding runs first, so escaped markup is removed as well. Accepting an
    array lets all fields of a record share one copy of this large expression.
    """
    return transform(
        texts, lambda text: when(text.isNotNull(), _clean_single_text(text))
    )


def words(text: Column) -> Column:
    """Tokenize `text` into maximal sequences of Unicode letters and digits, preserving order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def split_on_commas(text: Column) -> Column:
    """Split cleaned text on commas into trimmed, non-blank values."""
    return array_remove(split(text, " ?, ?"), "")


def _clean_single_text(text: Column) -> Column:
    """Clean one string, using a much cheaper trim-only fast path if it has no entities, tags or extra whitespace."""
    needs_cleaning = (
        text.contains("<")
        | text.contains("&")
        | text.contains("  ")
        | ~text.rlike(_ALREADY_CLEAN)
    )
    normalized = trim(
        regexp_replace(
            let(decode_entities(text), _strip_tags), _SKIP_PLAIN + _WHITESPACE_RUN, " "
        )
    )
    return when(
        needs_cleaning, let(normalized, lambda value: when(value != "", value))
    ).otherwise(trim(text))


def _strip_tags(text: Column) -> Column:
    """Replace HTML tags with spaces. Skip the text after the last `>`, where each `<` would rescan to the end."""
    tail = substring_index(text, ">", -1)
    head = left(text, length(text) - length(tail))
    return when(
        text.contains("<"), concat(regexp_replace(head, _TAG, " "), tail)
    ).otherwise(text)
