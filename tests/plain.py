"""Brute-force versions of the record rules and of a load, on Python's own parsers, to test the jobs against."""

import csv
import hashlib
import html
import io
import json
import re
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from functools import cache

from tests.tables import read_rows
from vacancylake import vocabulary
from vacancylake.schemas import POSTING_COLUMNS, SALARY_COLUMNS
from vacancylake.taxonomy import DEFAULT_TAXONOMY


def to_cents(number):
    return Decimal(number).quantize(
        Decimal("0.01"), context=Context(prec=500, rounding=ROUND_HALF_UP)
    )


def share(part, whole):
    return int(Fraction(part, whole) * 10_000 + Fraction(1, 2)) / 10_000


def midpoint(salary):
    bounds = [
        salary[name]
        for name in ("salary_from", "salary_to")
        if salary and salary[name] is not None
    ]
    return to_cents(sum(bounds) / len(bounds)) if bounds else None


def comparable_salary(salary):
    terms = salary and (salary["currency_code"], salary["salary_period"])
    return midpoint(salary) if terms == ("RUB", "month") else None


def month_of(row):
    return (
        (row["published_at"] or row["collected_at"])
        .astimezone(UTC)
        .date()
        .replace(day=1)
    )


def try_parse_json(text):
    with suppress(TypeError, ValueError):
        return json.loads(text)
    return None


def contains(value, pattern):
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and contains(value[key], wanted)
            for key, wanted in pattern.items()
        )
    if isinstance(pattern, list):
        return all(any(contains(item, wanted) for item in value) for wanted in pattern)
    return value == pattern


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


def clean(value):
    return (
        " ".join(re.sub("<[^>]+>", " ", html.unescape(to_text(value) or "")).split())
        or None
    )


def mentions(text, term, later=None):
    """Whether `term`, and then `later`, stand in `text` as whole words."""
    text = text.lower()

    def spans(word):
        return (
            [
                match.span(1)
                for match in _whole_word_pattern(word.lower()).finditer(text)
            ]
            if word.lower() in text
            else []
        )

    return any(
        later is None or any(start >= end for start, _ in spans(later))
        for _, end in spans(term)
    )


@cache
def _whole_word_pattern(word):
    return re.compile(rf"(?<!\w)(?=({re.escape(word)})(?!\w))")


def match_codes(terms_by_code, *parts):
    text = " ".join(filter(None, parts))
    return [
        code
        for code, terms in terms_by_code.items()
        if any(
            mentions(text, term) if isinstance(term, str) else mentions(text, *term)
            for term in terms
        )
    ]


def match_skills(*parts):
    return match_codes(
        {skill.code: skill.terms for skill in DEFAULT_TAXONOMY.skills}, *parts
    )


def instant(text):
    with suppress(TypeError, ValueError):
        if re.fullmatch(r"[\d-]+([T ].+)?", text):
            moment = datetime.fromisoformat(text)
            return moment.replace(tzinfo=moment.tzinfo or UTC)
    return None


def amount(text):
    digits = (text or "").translate({ord(" "): None, ord(","): "."})
    return (
        to_cents(digits)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits)
        else None
    )


def describe(record):
    """A record with everything that the rules derive from it."""
    document = try_parse_json(record["payload"])
    members = document if isinstance(document, dict) else {}
    values = {
        name: next((members[key] for key in keys if clean(members.get(key))), None)
        for name, keys in vocabulary.FIELD_ALIASES.items()
    }
    text = {name: clean(value) for name, value in values.items()}

    def coded(name, spellings, otherwise):
        codes = {form: code for code, forms in spellings.items() for form in forms}
        return codes.get((text[name] or "").lower(), otherwise)

    listed = values["skills"]
    pieces = (
        listed
        if isinstance(listed, list)
        else re.split("[;,|\n]", to_text(listed) or "")
    )
    items = list(filter(None, map(clean, pieces)))
    links = dict.fromkeys(
        match_skills(text["title"], text["description_text"]), (False, "regex")
    )
    links |= dict.fromkeys(match_skills(*items), (True, "manual"))

    pieces = list(filter(None, map(str.strip, (text["location"] or "").split(","))))
    prose = f"{text['work_format']} {text['title']} {text['description_text']}".lower()
    formats = [
        name
        for name, hints in vocabulary.WORK_FORMAT_HINTS.items()
        if any(hint in prose for hint in hints)
    ]
    roles = match_codes(
        {role.code: role.terms for role in DEFAULT_TAXONOMY.roles},
        text["title"],
        text["role_hint"],
    )

    bounds = {name: amount(text[name]) for name in ("salary_from", "salary_to")}
    given = [bound for bound in bounds.values() if bound is not None]
    salary = {
        name: None if bound is None or abs(bound) >= 10**10 else bound
        for name, bound in bounds.items()
    } | {
        "currency_code": coded("currency_code", vocabulary.CURRENCY_ALIASES, "RUB"),
        "gross_type": coded("gross_type", vocabulary.GROSS_ALIASES, "unknown"),
        "salary_period": coded("salary_period", vocabulary.PERIOD_ALIASES, "month"),
    }
    published = instant(text["published_at"])
    faults = {
        "salary_negative": min(given, default=0) < 0,
        "salary_reversed": given != sorted(given),
        "salary_overflow": max(map(abs, given), default=0) >= 10**10,
        "url_format": not (text["vacancy_url"] or "http://").startswith(
            ("http://", "https://")
        ),
        "published_after_collected": (published or record["collected_at"])
        > record["collected_at"],
    }
    missing = [name for name in vocabulary.REQUIRED_FIELDS if not text[name]]
    valid = record["source_name"] in vocabulary.KNOWN_SOURCES and not missing
    derived = {
        "document": document if isinstance(document, dict) else None,
        "values": values,
        "key": (record["source_name"], to_text(values["source_vacancy_id"])),
        "source_vacancy_id": to_text(values["source_vacancy_id"]),
        "role_code": [*roles, "other_data_role"][0],
        "seniority_level": [
            *match_codes(
                DEFAULT_TAXONOMY.levels, text["title"], text["seniority_level"]
            ),
            "unknown",
        ][0],
        "employment_type": coded(
            "employment_type", vocabulary.EMPLOYMENT_ALIASES, "unknown"
        ),
        "work_format": [*formats, "unknown"][0],
        "city": text["city"] or [*pieces, None][0],
        "country": text["country"] or ["Russia", *pieces[1:]][-1],
        "published_at": published,
        "items": items,
        "links": links,
        "salary": salary if given else None,
        "missing": missing,
        "faults": [name for name, broken in faults.items() if broken],
        "valid": valid,
        "loadable": valid and not any(faults.values()),
    }
    return record | text | derived


@cache
def feed(data_dir):
    """The described records of a data folder in load order."""
    records = map(describe, read_rows(data_dir, "source_records"))
    return sorted(
        records, key=lambda record: (record["collected_at"], record["record_id"])
    )


def filter_valid_batches(records):
    dropped = {
        record["batch_id"]
        for record in records
        if record["valid"] and not record["loadable"]
    }
    return [record for record in records if record["batch_id"] not in dropped]


def group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row) if callable(key) else row[key], []).append(row)
    return groups


def content_of(record):
    return json.dumps(record["document"], sort_keys=True)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def flatten_salary(row):
    """The salary columns of a record or a vacancy, all null without one."""
    nothing = dict.fromkeys([*SALARY_COLUMNS, "salary_comment"])
    return nothing | (row["salary"] or {}) | {"salary_mid": midpoint(row["salary"])}


def stored_vacancies(data_dir):
    """The stored vacancies by key, each with its role code, salary, links and raw row."""
    codes = {row["id"]: row["role_code"] for row in read_rows(data_dir, "job_roles")}
    slugs = {row["id"]: row["skill_slug"] for row in read_rows(data_dir, "skills")}
    salaries, links, raws = (
        group_by(read_rows(data_dir, name), "vacancy_id")
        for name in ("salary_info", "vacancy_skills", "raw_source_metadata")
    )
    return {
        (row["source_name"], row["source_vacancy_id"]): row
        | {
            "role_code": codes[row["role_id"]],
            "salary": salaries.get(row["id"], [None])[0],
            "raw": raws.get(row["id"], [None])[0],
            "links": {
                slugs[link["skill_id"]]: (link["is_required"], link["match_source"])
                for link in links.get(row["id"], [])
            },
            "record_id": None,
        }
        for row in read_rows(data_dir, "vacancies")
    }


def open_vacancies(data_dir):
    return [row for row in stored_vacancies(data_dir).values() if row["is_active"]]


def loaded(vacancies, records, load_time=None):
    """`vacancies` after the loadable ones of `records` were applied one at a time."""
    vacancies = dict(vacancies)
    for record in records:
        if not record["loadable"]:
            continue
        old = vacancies.get(record["key"], {"created_at": load_time})
        comment = {"salary_comment": (old.get("salary") or {}).get("salary_comment")}
        raw = {
            "source_url": record["vacancy_url"],
            "source_payload": record["payload"],
            "parser_version": "rule_based_v1",
            "http_status": 200,
            "collected_at": record["collected_at"],
            "created_at": (old.get("raw") or {}).get("created_at", load_time),
        }
        copied = [
            "source_name",
            "source_vacancy_id",
            "record_id",
            "role_code",
            "links",
            *POSTING_COLUMNS,
        ]
        vacancies[record["key"]] = {name: record[name] for name in copied} | {
            "is_active": True,
            "created_at": old["created_at"],
            "updated_at": load_time,
            "salary": record["salary"] and record["salary"] | comment,
            "raw": raw,
        }
    return vacancies


def summarize_vacancies(vacancies):
    """Vacancies with the columns that loads report."""
    return [
        row
        | {
            "salary_mid": midpoint(row["salary"]),
            "skill_slugs": ",".join(sorted(row["links"])),
            "parser_version": row["raw"] and row["raw"]["parser_version"],
        }
        for row in vacancies.values()
    ]


def demand(vacancies, *, monthly):
    """The count and share of each skill per cohort, or per month and cohort."""
    names = ["role_code", "seniority_level", *(["month_start"] if monthly else [])]
    dated = [
        row | {"month_start": month_of(row)}
        for row in vacancies.values()
        if row["is_active"]
    ]
    return [
        dict(zip(names, group, strict=True))
        | {
            "skill_slug": slug,
            "vacancy_count": len(hits),
            "vacancy_share": share(len(hits), len(members)),
        }
        for group, members in group_by(
            dated, lambda row: tuple(row[name] for name in names)
        ).items()
        for slug, hits in group_by(
            (slug for row in members for slug in row["links"]), str
        ).items()
    ]


def json_objects(text):
    """The records of a JSON file, or None if it is refused."""
    document = try_parse_json(text)
    items = document.get("items") if isinstance(document, dict) else document
    return (
        items
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


def csv_objects(text):
    header, *lines = [*csv.reader(io.StringIO(text, newline=""))] or [[]]
    return [
        dict(zip(header, line + [None] * len(header), strict=False))
        for line in lines
        if line
    ]


def deliveries(data_dir):
    """The files of a data folder in load order, each with its `problem` and described `records`."""
    files = sorted(
        read_rows(data_dir, "source_files"),
        key=lambda file: (file["collected_at"], file["file_id"]),
    )
    for file in files:
        name = file["file_name"].lower()
        read = (
            json_objects
            if name.endswith(".json")
            else csv_objects if name.endswith(".csv") else None
        )
        objects = read and read(file["file_text"])
        problems = {
            "unknown_source": file["source_name"] not in vocabulary.KNOWN_SOURCES,
            "unsupported_format": read is None,
            "unreadable": objects is None,
        }
        file["problem"] = next(
            (problem for problem, applies in problems.items() if applies), None
        )
        stamp = {"record_id": None, "batch_id": file["file_id"]}
        stamp |= {key: file[key] for key in ("source_name", "collected_at")}
        taken = [] if file["problem"] else objects
        file["records"] = [
            describe(stamp | {"payload": json.dumps(item)}) for item in taken
        ]
    return files
