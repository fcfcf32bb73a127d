"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    element_at,
    explode,
    lit,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it.

    Spark does not eliminate common subexpressions across `when` branches or inside a lambda.
    """
    # Bracket indexing would recompute the data type of the entire body for every row.
    return element_at(transform(array(value), lambda x: body(x)), 1)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse `value` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do that with a generator's output. Use this as a top-level expression in
    `select` or `withColumn`.
    """
    return explode(array(value))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def first_label(conditions: Mapping[str, Column], default: str | None) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the non-empty labels whose condition is true. Null conditions count as false."""
    # `array_compact` uses a lambda internally, which would exclude the conditions from code generation.
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")
