"""Tests for individual rules, using hand-written cases and property-based comparisons with Python's parsers."""

import html
import json
import time
from decimal import Decimal
from html.entities import html5

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    lower,
    to_json,
    when,
)

from tests import plain
from tests.tables import assert_same_rows, at, make_df, payload, record, rows_of
from vacancylake.functions import documents, numbers, terms
from vacancylake.functions.entities import decode_entities
from vacancylake.functions.text import clean_texts
from vacancylake.functions.times import parse_instant
from vacancylake.records.normalize import normalize
from vacancylake.sources.formats import csv_records
from vacancylake.sources.tables import create_small_table
from vacancylake.taxonomy import Concept, Taxonomy
from vacancylake.vocabulary import FIELD_ALIASES

# Each example is a whole table of strings and triggers a Spark job, so a few large examples are most efficient.
few_large_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def text_lists(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=14).map("".join),
        min_size=150,
        max_size=150,
    )


def apply(spark, transform, texts):
    df = create_small_table(spark, [(text,) for text in texts], "text string")
    return [
        row["result"]
        for row in rows_of(df.select(transform(col("text")).alias("result")))
    ]


def check(spark, transform, cases):
    assert dict(zip(cases, apply(spark, transform, cases), strict=True)) == cases


def clean_text(text):
    return clean_texts(array(text))[0]


def normalize_fields(spark, *fields, **options):
    records = [
        record(record_id, payload(record_id, **values))
        for record_id, values in enumerate(fields)
    ]
    return rows_of(
        normalize(make_df(spark, "source_records", records), **options).orderBy(
            "record_id"
        )
    )


def test_cleans_html_and_whitespace(spark):
    cases = {
        "  <p>Python&nbsp;and&nbsp;   SQL</p> ": "Python and SQL",
        "&lt;b&gt;x": "x",
        "a < b and c > d": "a d",
        "&amp;lt;": "&lt;",
        "<>": "<>",
        "a\u2003\x1f\x85b\u200b": "a b\u200b",
        "x" + " <br>" * 50_000 + "y": "x y",
        "<br>": None,
        None: None,
    }
    check(spark, clean_text, cases)


def test_unclosed_tags_clean_about_as_fast_as_plain_text(spark):
    durations = {}
    for fragment in ("a b ", "a < "):
        start = time.perf_counter()
        assert apply(spark, clean_text, [f"<p>{fragment * 250_000}"]) == [
            (fragment * 250_000).strip()
        ]
        durations[fragment] = time.perf_counter() - start
    assert durations["a < "] < 3 * durations["a b "] + 5


def test_json_numbers_are_parsed_without_precision_loss(spark):
    cases = {
        "1" * 39 + "2": "1" * 39 + "2",
        "-0." + "3" * 45: "-0." + "3" * 45,
        "1e400": "1" + "0" * 400,
        "-12.50E-3": "-0.0125",
        "1.5e+01": "15",
        "100.0": "100",
        "7.25": "7.25",
        "-0.0": "0",
        "0e5": "0",
        "1e999999999": "1e999999999",
        '"a\\":1e2,"': 'a":1e2,',
        '[1e2, {"b": 7.0, "a": "\\\\"}, -0]': '[1e2,{"a":"\\\\","b":7.0},-0]',
        "01e2": None,
        "1.e2": None,
        "{1e2: 3}": None,
    }

    def parse_value(value):
        return documents.as_text(
            documents.parse_members(
                format_string('{"x": 2e1, "a": %s }', value), ["a"]
            )["a"]
        )

    check(spark, parse_value, cases)


def test_canonical_json_preserves_numeric_literals(spark):
    literals = [
        "7",
        "7.0",
        "100",
        "1e2",
        "1e400",
        "0.0000001",
        "9" * 40,
        "9" * 39 + "8",
        '"7"',
    ]
    check(
        spark,
        documents.canonical_json,
        {f'{{ "id" : {number} }}': f'{{"id":{number}}}' for number in literals},
    )


def test_long_ids_stay_distinct_and_salary_overflow_is_flagged(spark):
    payloads = [
        payload(10**39 + 1),
        payload(10**39 + 2),
        payload(0.0, salary_from="?").replace('"?"', "1e400"),
    ]
    rows = rows_of(
        normalize(
            make_df(
                spark, "source_records", [record(*row) for row in enumerate(payloads)]
            )
        )
    )
    assert [(row["source_vacancy_id"], row["broken_rules"]) for row in rows] == [
        (str(10**39 + 1), []),
        (str(10**39 + 2), []),
        ("0", ["salary_overflow"]),
    ]


def test_trailing_content_cannot_spoof_end_of_document_sentinel(spark):
    suffixes = [
        ',{"end of document":0}',
        ',"end of document"',
        ',{"end of document":0}]}',
        '],"parts":[{"a":2}',
    ]
    cases = dict.fromkeys('{"a":1}' + suffix for suffix in suffixes)
    check(spark, lambda text: to_json(documents.parse_members(text, ["a"])), cases)
    check(spark, documents.canonical_json, cases)


def test_decodes_named_and_numeric_html_entities(spark):
    code_points = [*range(0x200), 0xD7FF, 0xD800, 0xDFFF, 0xFDD0, 0xFEFF, 0xFFFE]
    code_points += [0x1F600, 0x10FFFF, 0x110000, 10**30]
    texts = [f"a&{name}b" for name in html5]
    texts += [
        f"&#{code_point};&#x{code_point:x}z&#000000000{code_point}"
        for code_point in code_points
    ]
    assert apply(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_normalizes_all_unicode_whitespace(spark):
    characters = map(chr, [*range(0x3100), 0xFEFF, 0xFFFD, 0x1F600])
    texts = [
        template.replace("?", character)
        for character in characters
        for template in ("?", " a?b ", "я ? я")
    ]
    texts += ["", "  ", "word слово " * 100_000]
    assert apply(spark, clean_text, texts) == [plain.clean(text) for text in texts]


@few_large_examples
@given(
    text_lists(
        *"&&#xX;<> \n\xa0a1я", "amp", "lt", "not", "notin", "nbsp", "&#", "38", "&gt;"
    )
)
def test_markup_cleaning_matches_reference(spark, texts):
    assert apply(spark, clean_text, texts) == [plain.clean(text) for text in texts]


@few_large_examples
@given(
    text_lists(
        *'{}[],:" \\',
        '"a":',
        '"b":',
        "1",
        "1,",
        "01",
        "null",
        "tru",
        "NaN",
        '"x"',
        "'x'",
        "\n",
        "{}",
        "[]",
    )
)
def test_parse_members_accepts_exactly_the_well_formed_json_objects(spark, texts):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_python(text):
        try:
            return json.dumps(
                json.loads(text, parse_constant=reject_constant).get("a", "absent"),
                separators=(",", ":"),
            )
        except (ValueError, AttributeError):
            return None

    def parse_with_spark(text):
        members = documents.parse_members(text, ["a"])
        return when(
            members.isNotNull(), coalesce(to_json(members["a"]), lit('"absent"'))
        )

    templates = [
        "%s",
        '{"a":%s}',
        '{"b":%s,"a":2}',
        '{"a":[%s],"b":3}',
        '{"a":1}%s',
        '{"a":1,"a":%s,"b":3}',
    ]
    texts = [
        template % text[:length]
        for text in texts
        for template in templates
        for length in (1, 2, 4, None)
    ]
    assert apply(spark, parse_with_spark, texts) == list(map(parse_with_python, texts))


@few_large_examples
@given(text_lists(*'ab,,"" \\я\n', "\r\n"))
def test_csv_parsing_matches_reference(spark, texts):
    for text, records in zip(texts, apply(spark, csv_records, texts), strict=True):
        assert list(map(json.loads, records)) == plain.csv_objects(text), repr(text)


@few_large_examples
@given(text_lists(*"cC++. _я1", "net", "c++", ".net"))
def test_whole_word_search_matches_reference(spark, texts):
    rules = [
        ("c", None),
        ("C++", None),
        (".net", None),
        ("+", None),
        ("c net", None),
        ("c++", ".NET"),
        ("c", "c"),
        ("+", "+"),
    ]

    def match_rules(text):
        literal_matches = [
            terms.contains_any(
                lower(text), [(term, followed_by) if followed_by else term]
            )
            for term, followed_by in rules
        ]
        column_matches = [
            terms.contains_term(
                *map(terms.searchable, (text, lit(term), lit(followed_by)))
            )
            for term, followed_by in rules
        ]
        return array(*literal_matches, *column_matches)

    assert apply(spark, match_rules, texts) == [
        [plain.mentions(text, *rule) for rule in rules] * 2 for text in texts
    ]


def generate_payloads():
    """Return a strategy for lists of synthetic payloads with mixed JSON value types under the known keys."""
    fragments = [
        *" ,;|\n\xa0<>&_я",
        "<br>",
        "&nbsp;",
        "&#83;QL",
        "Data",
        "analyst",
        "PRODUCT",
        "jr",
        "ml",
        "engineer",
    ]
    fragments += [
        "a / b testing",
        "remote",
        "office",
        "usd",
        "yearly",
        "http://",
        "2026-04-01",
        "T10",
        "12",
        "-",
        ".5",
    ]
    texts = st.lists(st.sampled_from(fragments), max_size=5).map("".join)
    non_float_scalars = texts | st.sampled_from([None, False, 0, 7, -1, 10**20])
    scalars = non_float_scalars | st.sampled_from([12.5, 120000.0, 1e21, 1e-7])
    # Lists other than skills exclude floats: they are read as JSON text, where floats have no fixed representation.
    field_strategies = {
        key: scalars
        | st.lists(scalars if name == "skills" else non_float_scalars, max_size=3)
        for name, aliases in FIELD_ALIASES.items()
        for key in aliases
    }
    return st.lists(st.fixed_dictionaries({}, optional=field_strategies), min_size=20)


@few_large_examples
@given(generate_payloads())
def test_normalization_matches_reference(spark, payloads):
    records = [
        record(record_id, json.dumps(fields))
        for record_id, fields in enumerate(payloads)
    ]
    expected = (
        row
        | plain.flatten_salary(row)
        | {
            "is_valid": row["valid"],
            "is_loadable": row["loadable"],
            "broken_rules": row["faults"],
        }
        | {
            "skill_slug": sorted(row["links"]),
            "is_required": [link[0] for _, link in sorted(row["links"].items())],
        }
        for row in map(plain.describe, records)
    )
    result_df = normalize(make_df(spark, "source_records", records))
    flattened_df = result_df.select(
        "*", "salary.*", "skill_list.skill_slug", "skill_list.is_required"
    )
    assert_same_rows(
        flattened_df, expected, ignore=["salary", "skill_list", "message", "overflowed"]
    )


def test_timestamp_parsing(spark):
    valid = {
        "20260401": at("2026-04-01"),
        "2026-04-01T01:00+03:00": at("2026-03-31T22:00"),
        "2026-04-01 10": at("2026-04-01T10:00"),
        "20260401T101112,1234569-0030": at("2026-04-01T10:41:12.123456"),
        "2024-02-29T00:00:00.5Z": at("2024-02-29T00:00:00.5"),
        "1969-12-31T23:00+23": at("1969-12-31"),
    }
    invalid = [
        "2026-04",
        "2026-4-1",
        "2026-0401",
        "2026-02-30",
        "2026-W14-3",
        "01.04.2026",
        "2026-04-01Z",
        "yesterday",
    ]
    invalid += [
        "2026-04-01T24:00",
        "2026-04-01T10:00:60",
        "2026-04-01T10:00+24:00",
        "0000-01-01",
    ]
    check(spark, parse_instant, valid | dict.fromkeys(invalid))


def test_amount_parsing(spark):
    valid = {
        "120 000,50": "120000.50",
        "120,000": "120",
        "1e5": "100000",
        "-.005": "-0.01",
        "+5.": "5",
        "0e999": "0",
    }
    valid["1e-999999999"] = "0"
    invalid = [
        "1,200.50",
        "100k",
        "1_000",
        "NaN",
        "Infinity",
        "1d",
        ".",
        "9999999999.995",
        "1e999999999",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(spark, lambda text: numbers.as_money(numbers.parse_amount(text)), cases)


def test_midpoints_and_shares_round_half_away_from_zero(spark):
    bounds = [
        (Decimal("100.01"), Decimal("100.02")),
        (None, Decimal(90)),
        (Decimal(0), None),
        (None, None),
    ]
    bounds_df = create_small_table(
        spark, bounds, "salary_from decimal(12,2), salary_to decimal(12,2)"
    )
    assert [row[0] for row in bounds_df.select(numbers.midpoint()).collect()] == [
        Decimal("100.02"),
        90,
        0,
        None,
    ]

    fractions = [(1, 32), (-1, 32), (57, 800), (3, 10), (3, 0), (10**15, 3 * 10**15)]
    shares_df = create_small_table(
        spark, fractions, "part bigint, whole bigint"
    ).select(numbers.share("part", "whole"))
    assert [row[0] for row in shares_df.collect()] == [
        0.0313,
        -0.0313,
        0.0713,
        0.3,
        None,
        0.3333,
    ]


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "role_code",
            [
                ({"title": "Product Analyst (AB tests / BI)"}, "product_analyst"),
                ({"title": "Product Data Analyst"}, "product_analyst"),
                ({"title": "Machine Learning Engineer, data scientist"}, "ml_engineer"),
                ({"title": "Scientist, Applied DATA"}, "data_scientist"),
                ({"title": "Analyst", "role": "Big Data"}, "data_analyst"),
                ({"title": "Data Quality Analyst"}, "other_data_role"),
                ({"title": "Data Engineer"}, "other_data_role"),
            ],
        ),
        (
            "seniority_level",
            [
                ({"title": "Senior Analyst", "level": "jr"}, "junior"),
                ({"title": "Internal Auditor"}, "unknown"),
                ({"title": "Mid-level"}, "middle"),
                ({"title": "Analyst (Stazher)"}, "intern"),
                ({"title": "Principal Analyst"}, "lead"),
            ],
        ),
        (
            "work_format",
            [
                ({"title": "Chief Data Officer"}, "office"),
                ({"format": "on-site"}, "unknown"),
                ({"format": "Remote"}, "remote"),
                ({"format": "remote", "body": "hybrid cloud"}, "hybrid"),
            ],
        ),
        (
            "employment_type",
            [
                ({"employment": "Full Time"}, "full_time"),
                ({"employment": "fulltime"}, "unknown"),
                ({"employment": "intern"}, "internship"),
            ],
        ),
        (
            "city",
            [
                ({"location": "Austin, TX, USA"}, "Austin"),
                ({"location": ", ,"}, None),
                ({"location": "A", "city": "B"}, "B"),
            ],
        ),
        (
            "country",
            [
                ({"location": "Austin, TX, USA"}, "USA"),
                ({"location": "Berlin"}, "Russia"),
            ],
        ),
    ],
)
def test_classification(spark, column, cases):
    rows = normalize_fields(spark, *(fields for fields, _ in cases))
    assert [row[column] for row in rows] == [expected for _, expected in cases]


def test_listed_skills_are_required_and_mentioned_skills_are_optional(spark):
    rows = normalize_fields(
        spark,
        {"skills": "AB tests; A/B test; Spark"},
        {"skills": ["PostgreSQL"]},
        {"skills": ["machine", "learning"]},
        {
            "skills": ["Postgres", "Python"],
            "description": "sklearn, experimentation, a dashboard, SQL and python",
        },
    )
    assert [
        [(link["skill_slug"], link["is_required"]) for link in row["skill_list"]]
        for row in rows
    ] == [
        [],
        [("postgresql", True)],
        [("machine_learning", True)],
        [
            ("a_b_testing", False),
            ("bi", False),
            ("postgresql", True),
            ("python", True),
            ("scikit-learn", False),
            ("sql", False),
        ],
    ]


def test_unknown_currency_and_period_default_to_roubles_per_month(spark):
    (row,) = normalize_fields(
        spark, {"salary_to": "15", "currency": "gbp", "salary_period": "hourly"}
    )
    assert [
        row["salary"][name] for name in ("salary_mid", "currency_code", "salary_period")
    ] == [15, "RUB", "month"]


def test_custom_taxonomy_replaces_default(spark):
    taxonomy = Taxonomy(
        roles=(Concept("developer", "Developer", "data", (("C#", "developer"),)),),
        fallback_role=Concept("other", "Other", "data"),
        levels={"senior": ("Старший",)},
        skills=(Concept("dotnet", ".NET", "programming", (".NET",)),),
    )
    first, second = normalize_fields(
        spark,
        {"title": "старший c# web developer", "skills": ".net, sql"},
        {"body": "asp.net"},
        taxonomy=taxonomy,
    )
    assert (first["role_code"], first["seniority_level"], len(first["skill_list"])) == (
        "developer",
        "senior",
        1,
    )
    assert (second["role_code"], second["seniority_level"], second["skill_list"]) == (
        "other",
        "unknown",
        [],
    )


def test_json_containment(spark):
    pattern = {"a": [{"b": 1.5}, "x", []], "c.d": None, "e": {}, "f": 100}
    matching_doc = {
        "a": ["x", [1], 3, {"b": 1.50, "z": 0}],
        "c.d": None,
        "e": {"k": 1},
        "f": 1e2,
    }
    mismatches = [
        {"a": ["x", []]},
        {"a": [{"b": "1.5"}, "x", []]},
        {"a": "x"},
        {"c.d": "null"},
        {"e": []},
        {"f": "100"},
    ]
    cases = {json.dumps(matching_doc): True, "[]": False, "{": False} | {
        json.dumps(matching_doc | mismatch): False for mismatch in mismatches
    }
    check(
        spark,
        lambda text: documents.json_contains(documents.parse_object(text), pattern),
        cases,
    )
