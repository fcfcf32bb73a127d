"""Tests comparing the normalization jobs with a brute-force reference implementation."""

import json
from itertools import groupby

import pytest

from tests import plain
from tests.tables import assert_same_rows, rows_of
from vacancylake.records import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.clean_text_fields,
        queries.classify_role_and_level,
        queries.map_work_terms,
        queries.derive_city_country,
    ],
)
def test_record_attributes_match_reference(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), plain.feed(data_dir))


def test_fields_are_conformed_but_not_cleaned(spark, data_dir):
    expected = (
        row | {name: plain.to_text(value) for name, value in row["values"].items()}
        for row in plain.feed(data_dir)
    )
    assert_same_rows(queries.conform_aliased_fields(spark, data_dir), expected)


def test_skill_items_are_numbered_after_blanks_are_dropped(spark, data_dir):
    expected = (
        row | {"item_no": item_no, "item_text": item}
        for row in plain.feed(data_dir)
        for item_no, item in enumerate(row["items"], start=1)
    )
    assert_same_rows(queries.split_skill_lists(spark, data_dir), expected)


def test_publication_times_and_months_are_utc_regardless_of_session_time_zone(
    spark, data_dir, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = (
        row
        | {
            "unreadable": row["values"]["published_at"] is not None
            and row["published_at"] is None,
            "month_start": plain.month_of(row),
        }
        for row in plain.feed(data_dir)
    )
    assert_same_rows(queries.parse_published_times(spark, data_dir), expected)


def test_normalized_salaries_match_reference(spark, data_dir):
    expected = (
        row
        | plain.flatten_salary(row)
        | {"overflowed": "salary_overflow" in row["faults"]}
        for row in plain.feed(data_dir)
        if row["salary"]
    )
    assert_same_rows(queries.normalize_salaries(spark, data_dir), expected)


def test_extracted_skills_match_reference(spark, data_dir):
    expected = (
        row | {"skill_slug": slug, "is_required": is_required, "match_source": source}
        for row in plain.feed(data_dir)
        for slug, (is_required, source) in row["links"].items()
    )
    assert_same_rows(queries.extract_record_skills(spark, data_dir), expected)


def test_normalized_records_match_reference(spark, data_dir):
    def join_slugs(row, required):
        return ",".join(
            sorted(
                slug
                for slug, (is_required, _) in row["links"].items()
                if is_required == required
            )
        )

    expected = (
        row
        | plain.flatten_salary(row)
        | {
            "required_skills": join_slugs(row, True),
            "optional_skills": join_slugs(row, False),
        }
        for row in plain.feed(data_dir)
        if row["valid"]
    )
    assert_same_rows(queries.normalize_records(spark, data_dir), expected)


def test_equal_payloads_share_a_checksum(spark, data_dir):
    records_by_id = {
        row["record_id"]: row
        for row in plain.feed(data_dir)
        if row["document"] is not None
    }
    expected = (
        row
        | {
            "first_record_id": min(duplicate["record_id"] for duplicate in duplicates),
            "copies": len(duplicates),
        }
        for duplicates in plain.group_by(
            records_by_id.values(), plain.content_of
        ).values()
        for row in duplicates
    )
    result_df = queries.payload_checksums(spark, data_dir)
    assert_same_rows(result_df, expected, ignore=["canonical_payload", "checksum"])

    def assert_keys_sorted(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
        return dict(pairs)

    for row in rows_of(result_df):
        document = json.loads(
            row["canonical_payload"], object_pairs_hook=assert_keys_sorted
        )
        assert document == records_by_id[row["record_id"]]["document"]
        assert "\\u04" not in row["canonical_payload"]
        assert row["checksum"] == plain.sha256(row["canonical_payload"])


def valid_by_key(data_dir):
    return plain.group_by(
        (row for row in plain.feed(data_dir) if row["valid"]), "key"
    ).values()


def test_keeps_latest_record_per_vacancy(spark, data_dir):
    expected = (
        rows[-1]
        | {"record_count": len(rows), "first_collected_at": rows[0]["collected_at"]}
        for rows in valid_by_key(data_dir)
    )
    assert_same_rows(queries.latest_record_per_vacancy(spark, data_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_consecutive_equal_payloads_form_one_version(spark, data_dir):
    expected = []
    for rows in valid_by_key(data_dir):
        runs = [list(run) for _, run in groupby(rows, plain.content_of)]
        end_times = [*(run[0]["collected_at"] for run in runs[1:]), None]
        for version_no, (run, valid_to) in enumerate(
            zip(runs, end_times, strict=True), start=1
        ):
            interval = {"valid_from": run[0]["collected_at"], "valid_to": valid_to}
            expected.append(
                run[0] | interval | {"version_no": version_no, "record_count": len(run)}
            )
    assert_same_rows(queries.vacancy_version_history(spark, data_dir), expected)
