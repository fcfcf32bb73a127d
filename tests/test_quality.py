"""Tests for record rejection, quarantine, payload profiling, and audits of a deliberately invalid store."""

import json
from collections import Counter

import pytest

from tests import plain
from tests.tables import (
    assert_same_rows,
    at,
    link,
    make_raw_row,
    role,
    salary,
    skill,
    vacancy,
    write_data_dir,
)
from vacancylake.quality import queries
from vacancylake.schemas import POSTING_COLUMNS
from vacancylake.sources.published import PublishedTables
from vacancylake.vocabulary import CODED_FIELDS, FIELD_ALIASES

JSON_TYPES = {
    str: "text",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
    dict: "object",
}


def read_published_table(spark, output_dir, name):
    return PublishedTables(spark, str(output_dir)).current().read(name)


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("broken"),
        job_roles=[role(1, "data_analyst"), role(2, "Data Analyst", group="sales")],
        skills=[skill(1, "SQL", skill_category=" ")],
        vacancies=[
            vacancy(1),
            vacancy(
                2,
                source_vacancy_id="1",
                role_id=7,
                title=None,
                published_at=at("2030-01-01"),
            ),
            vacancy(3, source_vacancy_id="1", role_id=7, country=None),
        ],
        salary_info=[salary(1, 2, -1), salary(9, None)],
        vacancy_skills=[link(1, 1), link(1, 1), link(1, 5) | {"match_source": "guess"}],
        raw_source_metadata=[
            make_raw_row(1, {}, http_status=99, source_url="ftp://example.invalid")
        ],
    )


def test_each_record_is_either_rejected_with_a_message_or_accepted(
    spark, data_dir, tmp_path
):
    expected = []
    for row in plain.feed(data_dir):
        label = (
            row["source_vacancy_id"]
            if row["values"]["source_vacancy_id"]
            else f"row_{row['record_no']}"
        )
        errors = ", ".join(f"Missing required field: {name}" for name in row["missing"])
        verdict = (
            {"verdict": "rejected", "message": f"{label}: {errors}"}
            if errors
            else {"verdict": "accepted"}
        )
        expected.append(row | {"record_label": label, "message": None} | verdict)
    rejected_df = queries.reject_invalid_records(spark, data_dir, str(tmp_path))
    assert_same_rows(rejected_df, (row for row in expected if row["message"]))
    assert_same_rows(read_published_table(spark, tmp_path, "records"), expected)


def test_record_is_quarantined_once_regardless_of_violation_count(
    spark, data_dir, tmp_path
):
    quarantined = [
        row for row in plain.feed(data_dir) if row["valid"] and row["faults"]
    ]
    violations_df = queries.quarantine_constraint_breaks(spark, data_dir, str(tmp_path))
    assert_same_rows(
        violations_df,
        (row | {"rule_name": name} for row in quarantined for name in row["faults"]),
    )
    assert_same_rows(
        read_published_table(spark, tmp_path, "quarantine"),
        (row | {"broken_rules": row["faults"]} for row in quarantined),
    )


def test_payload_key_profile(spark, data_dir):
    timestamps_by_group = {}
    for row in plain.feed(data_dir):
        for key, value in (row["document"] or {}).items():
            group = row["source_name"], key, JSON_TYPES.get(type(value), "null")
            timestamps_by_group.setdefault(group, []).append(row["collected_at"])
    expected = (
        {"source_name": source, "key_name": key, "value_type": value_type}
        | {
            "record_count": len(timestamps),
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        | {"recognized": any(key in aliases for aliases in FIELD_ALIASES.values())}
        for (source, key, value_type), timestamps in timestamps_by_group.items()
    )
    assert_same_rows(queries.payload_key_profile(spark, data_dir), expected)


@pytest.mark.parametrize(
    "pattern", [queries.PROMOTED_WITH_RELOCATION, {"tags": []}, {}]
)
def test_payload_search(spark, data_dir, pattern):
    expected = [
        row | {"vacancy_id": row["id"], "parser_version": row["raw"]["parser_version"]}
        for row in plain.stored_vacancies(data_dir).values()
        if row["raw"]
        and plain.contains(json.loads(row["raw"]["source_payload"]), pattern)
    ]
    assert expected
    assert_same_rows(queries.search_raw_payloads(spark, data_dir, pattern), expected)


def test_reports_unparseable_field_values(spark, data_dir):
    parsers = {
        "salary_from": plain.amount,
        "salary_to": plain.amount,
        "published_at": plain.instant,
    }

    def is_parseable(name, text):
        if name in parsers:
            return parsers[name](text) is not None
        return any(
            text.lower() in aliases for aliases in CODED_FIELDS[name][0].values()
        )

    timestamps_by_group = {}
    for row in plain.feed(data_dir):
        for name in (*parsers, *CODED_FIELDS):
            if (
                row["valid"]
                and (text := plain.clean(row["values"][name]))
                and not is_parseable(name, text)
            ):
                timestamps_by_group.setdefault(
                    (row["source_name"], name, text), []
                ).append(row["collected_at"])
    defaults = {
        "employment_type": "unknown",
        "currency_code": "RUB",
        "gross_type": "unknown",
        "salary_period": "month",
    }
    expected = (
        {
            "source_name": source,
            "field_name": name,
            "sent_value": text,
            "stored_as": defaults.get(name),
        }
        | {"record_count": len(timestamps), "last_seen": max(timestamps)}
        for (source, name, text), timestamps in timestamps_by_group.items()
    )
    assert timestamps_by_group
    assert_same_rows(queries.unread_field_values(spark, data_dir), expected)


def test_overwrite_preview_matches_load_result(spark, data_dir):
    stored = plain.stored_vacancies(data_dir)
    updates = [
        (
            stored[key] | plain.flatten_salary(stored[key]),
            row | plain.flatten_salary(row),
        )
        for key, row in plain.loaded(stored, plain.feed(data_dir)).items()
        if key in stored and row["record_id"] is not None
    ]
    expected = []
    for source, pairs in plain.group_by(
        updates, lambda pair: pair[0]["source_name"]
    ).items():
        for name in {"role_code", *POSTING_COLUMNS, "salary_mid", "currency_code"} - {
            "collected_at"
        }:
            changes = Counter(
                (old[name] is None, new[name] is None)
                for old, new in pairs
                if old[name] != new[name]
            )
            counts = {
                "changed": changes[False, False],
                "cleared": changes[False, True],
                "filled": changes[True, False],
            }
            expected.append(
                {"source_name": source, "column_name": name, "reloaded": len(pairs)}
                | counts
            )
    assert any(row["cleared"] for row in expected)
    assert_same_rows(queries.preview_feed_overwrites(spark, data_dir), expected)


def test_classification_drift_compares_stored_and_title_derived_values(spark, data_dir):
    pair_counts, totals = Counter(), Counter()
    for row in plain.stored_vacancies(data_dir).values():
        reclassified = plain.describe(
            row | {"payload": json.dumps({"title": row["title"]})}
        )
        for name in ("role_code", "seniority_level"):
            pair_counts[name, row[name], reclassified[name]] += 1
            totals[name, row[name]] += 1
    expected = (
        {"column_name": name, "stored_value": stored_value, "rule_value": rule_value}
        | {
            "vacancy_count": count,
            "share_of_stored": plain.share(count, totals[name, stored_value]),
        }
        for (name, stored_value, rule_value), count in pair_counts.items()
    )
    assert_same_rows(queries.classification_drift(spark, data_dir), expected)


def test_classification_drift_applies_load_cleaning_to_stored_titles(spark, tmp_path):
    vacancies = [vacancy(1, title="<b>Jr</b> Data&nbsp; Analyst")]
    input_dir = write_data_dir(
        tmp_path, job_roles=[role(1, "data_analyst")], vacancies=vacancies
    )
    assert (
        queries.classification_drift(spark, input_dir)
        .filter("stored_value = rule_value")
        .count()
        == 2
    )


def test_constraint_violations_are_counted_by_rule(spark, broken_dir):
    violations_df = queries.audit_store_constraints(spark, broken_dir).filter(
        "broken_rows > 0"
    )
    assert sorted(violations_df.collect()) == [
        ("job_roles", "role_code", 2, 1),
        ("job_roles", "role_group", 2, 1),
        ("raw_source_metadata", "http_status", 1, 1),
        ("raw_source_metadata", "source_url", 1, 1),
        ("salary_info", "salary_empty", 2, 1),
        ("salary_info", "salary_negative", 2, 1),
        ("salary_info", "salary_reversed", 2, 1),
        ("skills", "skill_category", 1, 1),
        ("skills", "skill_slug", 1, 1),
        ("vacancies", "not_null", 3, 2),
        ("vacancies", "published_at", 3, 1),
        ("vacancy_skills", "match_source", 3, 1),
    ]


def test_duplicate_keys_are_written_with_counts(spark, broken_dir, tmp_path):
    summary_df = queries.audit_repeated_keys(spark, broken_dir, str(tmp_path))
    assert summary_df.filter("key_name = 'vacancy_key' AND checked_rows > 0").first()[
        2:
    ] == (3, 1, 2)
    assert sorted(read_published_table(spark, tmp_path, "repeated_keys").collect()) == [
        ("job_roles", "role_name", '{"role_name":"Data Analyst"}', 2),
        (
            "vacancies",
            "vacancy_key",
            '{"source_name":"manual","source_vacancy_id":"1"}',
            3,
        ),
        ("vacancy_skills", "link", '{"vacancy_id":1,"skill_id":1}', 2),
    ]


def test_orphaned_foreign_keys_are_written_with_counts(spark, broken_dir, tmp_path):
    summary_df = queries.audit_references(spark, broken_dir, str(tmp_path))
    assert summary_df.filter("column_name = 'role_id'").first()[2:] == (3, 2, 1)
    assert sorted(
        read_published_table(spark, tmp_path, "missing_values").collect()
    ) == [
        ("salary_info", "vacancy_id", "9", 1),
        ("vacancies", "role_id", "7", 2),
        ("vacancy_skills", "skill_id", "5", 1),
    ]
