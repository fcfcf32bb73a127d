"""Decode HTML5 entities using Spark built-in functions.

The lookup tables come from Python's standard library and are embedded in the query plan as
literals.
"""

import html
import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from vacancylake.functions.columns import let

# Spark map lookups are linear scans. Sorting by code point puts the most common entities first.
_NAMED_ENTITIES = dict(sorted(html5.items(), key=lambda entry: entry[1]))
_NAMES_WITHOUT_SEMICOLON = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# Low code points that HTML5 remaps: control characters and the Windows-1252 range.
_REMAPPED_CODE_POINTS = {
    str(code_point): character
    for code_point in range(0xA0)
    if (character := html.unescape(f"&#{code_point};")) != chr(code_point)
}

# These account for most entities in real data. Their decoded characters cannot form part of another
# entity, so replacing them first does not change the result.
_COMMON_ENTITIES = ("lt;", "gt;", "nbsp;")

_NUMERIC_ENTITY = "^#(?:[0-9]+|[xX][0-9a-fA-F]+);?"


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities non-recursively, so `&amp;lt;` becomes `&lt;`."""
    partially_decoded = text
    for name in _COMMON_ENTITIES:
        partially_decoded = replace(
            partially_decoded, lit(f"&{name}"), lit(html5[name])
        )
    decoded = transform(split(partially_decoded, "&"), _decode_segment)
    return when(text.contains("&"), array_join(decoded, "")).otherwise(text)


def _decode_segment(segment: Column, position: Column) -> Column:
    """Decode a segment's leading entity, or restore its `&` if there is none. The first segment is left unchanged."""
    decoded = when(
        segment.rlike(_NUMERIC_ENTITY), _decode_numeric_entity(segment)
    ).otherwise(_decode_named_entity(segment))
    return when(position == 0, segment).otherwise(
        coalesce(decoded, concat(lit("&"), segment))
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    map_literal = from_json(
        lit(json.dumps(mapping, separators=(",", ":"))), "map<string,string>"
    )
    return try_element_at(map_literal, key)


def _decode_named_entity(segment: Column) -> Column:
    """Decode the leading named entity, preferring a full match over the longest name that needs no semicolon."""
    candidates = array(
        regexp_extract(segment, "^[A-Za-z0-9]+;", 0),
        regexp_extract(segment, f"^(?:{'|'.join(_NAMES_WITHOUT_SEMICOLON)})", 0),
    )
    decoded_candidates = transform(
        array_remove(candidates, ""),
        lambda name: concat(
            _lookup(_NAMED_ENTITIES, name), substr(segment, length(name) + 1)
        ),
    )
    return get(array_compact(decoded_candidates), 0)


def _decode_numeric_entity(segment: Column) -> Column:
    """Decode the leading numeric entity. Parsing stops at eight significant digits, which is already out of range."""
    decimal = regexp_extract(segment, "^#0*([0-9]{1,8})", 1)
    hexadecimal = conv(regexp_extract(segment, "^#[xX]0*([0-9a-fA-F]{1,8})", 1), 16, 10)
    code_point = coalesce(hexadecimal, decimal).cast("bigint")
    return concat(
        let(code_point, _decode_code_point),
        regexp_replace(segment, _NUMERIC_ENTITY, ""),
    )


def _decode_code_point(number: Column) -> Column:
    is_invalid = number.between(0xD800, 0xDFFF) | (number > sys.maxunicode)
    is_noncharacter = number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE)
    decoded_char = decode(unhex(lpad(F.hex(number), 8, "0")), "UTF-32")
    return (
        when(is_invalid, "\N{REPLACEMENT CHARACTER}")
        .when(is_noncharacter, "")
        # The UTF-32 decoder would strip U+FEFF as a byte order mark.
        .when(number == 0xFEFF, "\N{BYTE ORDER MARK}")
        .otherwise(
            coalesce(
                _lookup(_REMAPPED_CODE_POINTS, number.cast("string")), decoded_char
            )
        )
    )
