"""Whole-word search for literal terms such as `sql`, `C++` or `.NET`.

A term matches as a whole word when it is not adjacent to a letter, digit or underscore. Terms known
when the plan is built are compiled to regexes (`contains_any`). For terms that come from a table,
both text and term are normalized to a *searchable* form: lowercased, with spaces around every
non-word character and at each end. This reduces whole-word search to substring search and avoids
compiling a regex per row.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    position,
    regexp_replace,
    split,
)

from vacancylake.functions.columns import any_of
from vacancylake.taxonomy import Term

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def concat_lower(*parts: Column | str) -> Column:
    """Concatenate strings or string arrays with spaces and lowercase the result. Nulls are skipped."""
    return lower(concat_ws(" ", *parts))


def contains_any(text: Column, terms: Iterable[Term]) -> Column:
    """Check whether lowercased text contains any of the given terms.

    Most texts do not contain a term's longest word, and a substring prefilter rejects them several
    times faster than a regex. Terms with the same longest word share one prefilter.
    """
    patterns = defaultdict(list)
    for term in terms:
        phrases = [
            phrase.lower() for phrase in ([term] if isinstance(term, str) else term)
        ]
        patterns[max(" ".join(phrases).split(" "), key=len)].append(
            _build_pattern(*phrases)
        )
    return any_of(
        text.contains(word) & text.rlike("|".join(word_patterns))
        for word, word_patterns in patterns.items()
    )


def searchable(text: Column | str) -> Column:
    """Normalize a text or term to its searchable form."""
    padded = regexp_replace(lower(text), f"[^{_WORD_CHARACTERS}]", " $0 ")
    return concat(lit(" "), padded, lit(" "))


def tokens(text: Column | str) -> Column:
    """Split searchable text into distinct words and symbols. The result includes the empty string."""
    return array_distinct(split(text, " "))


def contains_term(text: Column, term: Column, later_term: Column) -> Column:
    """Check whether `term` occurs, with `later_term` after it if not null. All inputs must be in searchable form."""
    # Adjacent terms can overlap by up to two padding spaces.
    term_end = position(term, text) + length(term) - 2
    return text.contains(term) & (
        later_term.isNull() | (position(later_term, text, term_end) > 0)
    )


def _build_pattern(phrase: str, later_phrase: str | None = None) -> str:
    if later_phrase is None:
        return _whole_word_pattern(phrase)
    # The atomic group prevents backtracking after the first occurrence, which keeps the search linear.
    return f"(?s:^(?>.*?{_whole_word_pattern(phrase)}).*?{_whole_word_pattern(later_phrase)})"


def _whole_word_pattern(phrase: str) -> str:
    # A literal prefix lets the regex engine skip ahead instead of testing every position.
    literal = re.escape(phrase)
    return f"{literal}(?<![{_WORD_CHARACTERS}]{literal})(?![{_WORD_CHARACTERS}])"
