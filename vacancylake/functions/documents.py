"""Strict parsing, canonical serialization and containment checks for JSON documents as variants.

Variants round long numbers and reformat those with an exponent or trailing zero. To preserve the
original digits, such numbers are parsed as strings with a marker prefix. Read values through the
functions in this module, which handle the marker.
"""

import secrets
from collections.abc import Iterable
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    left,
    length,
    lit,
    ltrim,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    sha2,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_variant_get,
    unhex,
    when,
)

from vacancylake.functions.columns import all_of, first_label, let

# JSON writers truncate timestamps to milliseconds unless given this format.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Random suffixes prevent collisions with document content. These markers never appear in results.
_PARTS, _END_MARK, _NUMBER_MARK = (
    f"{label}_{secrets.token_hex(8)}" for label in ("parts", "end", "number")
)

_LOSSY_PREFIX = r"(?:[-\d.]++[eE]|-?\d++\.\d++(?<=0)|[-\d.]{38}|-0(?!\.))"
_LOSSY_NUMBER = rf"(?={_LOSSY_PREFIX})-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}}])"
_UP_TO_LOSSY_NUMBER = (
    rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++|(?!{_LOSSY_NUMBER})[-+.\deE]++)*+)'
)

# `from_json` needs explicit options to reject non-standard JSON and flag partially parsed corrupt records.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Numbers with exponents over four digits are left as is, since expanding them could exhaust memory.
_NUMBER_PARTS = r"^(-?)(\d++)\.?(\d*+)(?:[eE]([+-]?)0*(\d{1,4}))?$"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark treats such documents as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant, returning null if it is not a JSON object."""
    return when(
        starts_with_bracket(text, "{"), _parse(text, "variant", f'"{_END_MARK}"')
    )


def parse_members(
    text: Column, keys: Iterable[str], data_type: str = "variant"
) -> Column:
    """Parse `keys` into a struct, returning null unless `text` is a JSON object whose `keys` match `data_type`.

    This is much cheaper than `parse_object` because all other fields are skipped.
    """
    fields_ddl = "".join(f"`{key}` {data_type}, " for key in keys)
    return _parse(
        text, f"struct<{fields_ddl}`{_END_MARK}` variant>", f'{{"{_END_MARK}":0}}'
    )


def parse_elements(text: Column) -> Column:
    """Parse a JSON array into variants, returning null for other input. The variant size limit applies per element."""
    return _parse(text, "array<variant>", f'["{_END_MARK}"]')


def has_lossy_number(text: Column) -> Column:
    """Check whether `text` may need number markers. Markers are per process, so persist its variant only if false."""
    return text.rlike(rf"[:,\[]\s*+{_LOSSY_PREFIX}")


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether `text` starts with `bracket`, ignoring leading JSON whitespace."""
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def as_list(value: Column, data_type: str = "variant") -> Column:
    """Cast a variant to an array of `data_type`, returning null if it is not an array."""
    return try_variant_get(value, "$", f"array<{data_type}>")


def as_map(value: Column) -> Column:
    """Cast a variant to a map, returning null if it is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_text(value: Column) -> Column:
    """Convert a variant to a string: strings unchanged, numbers in plain decimal notation, other values as JSON."""
    return let(value.cast("string"), _unmark_text)


def as_texts(values: Column) -> Column:
    """Apply the `as_text` conversion to an array of variants already cast to strings."""
    return transform(values, _unmark_text)


def as_json(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys, preserving the original number formatting."""
    return let(to_json(value), _unmark_numbers)


def json_type(value: Column) -> Column:
    """Return a variant's type name: text, boolean, null, list, object or number."""
    prefixes = {
        "text": "STRING",
        "boolean": "BOOLEAN",
        "null": "VOID",
        "list": "ARRAY",
        "object": "OBJECT",
    }
    type_name = let(
        schema_of_variant(value),
        lambda schema: first_label(
            {name: schema.startswith(prefix) for name, prefix in prefixes.items()},
            "number",
        ),
    )
    return when(value.cast("string").startswith(_NUMBER_MARK), "number").when(
        value.isNotNull(), type_name
    )


def canonical_json(text: Column) -> Column:
    """Serialize a JSON object compactly with sorted keys and minimal escaping, returning null for other input."""
    return as_json(parse_object(text))


def checksum(text: Column) -> Column:
    """Return the SHA-256 of a string's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def digest(*values: Column | str) -> Column:
    """Hash the given values into a 32-byte digest for equality comparisons."""
    return unhex(
        checksum(
            to_json(struct(*values), {"timestampFormat": MICROSECOND_TIMESTAMP_FORMAT})
        )
    )


def json_contains(value: Column, pattern: Any) -> Column:
    """Check whether a variant contains `pattern`, a value as returned by `json.loads`.

    Objects must contain every field of the pattern, and arrays every element, in any order.
    Scalars must match in both type and value.
    """
    if isinstance(pattern, dict):
        return let(
            as_map(value),
            lambda fields: fields.isNotNull()
            & all_of(
                json_contains(fields[key], subpattern)
                for key, subpattern in pattern.items()
            ),
        )
    if isinstance(pattern, list):
        return let(
            as_list(value),
            lambda items: items.isNotNull()
            & all_of(_any_item_contains(items, subpattern) for subpattern in pattern),
        )
    return coalesce(_equals_scalar(value, pattern), lit(False))


def _parse(text: Column, data_type: str, sentinel: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed JSON value of that type.

    Spark stops after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array followed by `sentinel`, a value of the same type that must parse as the second element.
    """

    def extract_value(parsed: Column) -> Column:
        sentinel_matches = (
            to_json(get(parsed[_PARTS], 1), {"ignoreNullFields": "true"}) == sentinel
        )
        return when(parsed["malformed"].isNull() & sentinel_matches, parsed[_PARTS][0])

    wrapped = concat(
        lit(f'{{"{_PARTS}":['), _mark_numbers(text), lit(f",{sentinel}]}}")
    )
    return let(
        from_json(
            wrapped,
            f"{_PARTS} array<{data_type}>, malformed string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_value,
    )


def _mark_numbers(text: Column) -> Column:
    """Quote and mark lossy numbers outside string literals. A cheap pre-check skips the rewrite for most documents."""
    marked = regexp_replace(
        text, f"{_UP_TO_LOSSY_NUMBER}({_LOSSY_NUMBER})", f'$1"{_NUMBER_MARK}$2"'
    )
    return when(has_lossy_number(text), marked).otherwise(text)


def _unmark_numbers(text: Column) -> Column:
    unmarked = regexp_replace(text, f'"{_NUMBER_MARK}([^"]*+)"', "$1")
    return when(text.contains(_NUMBER_MARK), unmarked).otherwise(text)


def _unmark_text(text: Column) -> Column:
    number = let(substr(text, lit(len(_NUMBER_MARK) + 1)), _normalize_decimal)
    unmarked = when(text.startswith(_NUMBER_MARK), number).otherwise(
        _unmark_numbers(text)
    )
    return when(text.contains(_NUMBER_MARK), unmarked).otherwise(text)


def _normalize_decimal(number: Column) -> Column:
    """Format a JSON number without an exponent, leading zeros or trailing fractional zeros."""

    def to_plain_decimal(parts: Column) -> Column:
        sign, exponent = parts[0], parts[3].cast("int")
        zeros = repeat(lit("0"), F.abs(exponent))
        digits = concat(zeros, parts[1], parts[2], zeros)
        point_pos = F.abs(exponent) + length(parts[1]) + exponent
        trimmed = btrim(
            concat(left(digits, point_pos), lit("."), substr(digits, point_pos + 1)),
            lit("0"),
        )
        unsigned = rtrim(regexp_replace(trimmed, r"^\.", "0."), lit("."))
        return regexp_replace(concat(sign, unsigned), "^-0$", "0")

    parts = split(regexp_replace(number, _NUMBER_PARTS, r"$1 $2 $3 $4\0$5"), " ")
    return when(number.rlike(_NUMBER_PARTS), let(parts, to_plain_decimal)).otherwise(
        number
    )


def _any_item_contains(items: Column, pattern: Any) -> Column:
    return exists(items, lambda item: json_contains(item, pattern))


def _equals_scalar(value: Column, scalar: str | bool | int | float | None) -> Column:
    if scalar is None:
        return is_variant_null(value)
    if isinstance(scalar, str):
        expected_type, expected_text = "text", scalar
    elif isinstance(scalar, bool):
        expected_type = "boolean"
        expected_text = str(scalar).lower()
    elif isinstance(scalar, int):
        expected_type = "number"
        expected_text = str(scalar)
    else:
        expected_type = "number"
        expected_text = format(Decimal(str(scalar)).normalize(), "f")
    return (as_text(value) == expected_text) & (json_type(value) == expected_type)
