"""Tests for loads and merges against a reference implementation that applies records sequentially."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests import plain
from tests.tables import (
    assert_same_rows,
    assert_table_integrity,
    at,
    make_df,
    payload,
    read_rows,
    record,
    rows_of,
)
from vacancylake.plans import load, queries
from vacancylake.plans.queries import LOAD_TIME
from vacancylake.quality.constraints import store_violations
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.sources.tables import read_feed
from vacancylake.store.store import Store


def expected_load_states(data_dir):
    before = plain.stored_vacancies(data_dir)
    return before, plain.loaded(before, plain.feed(data_dir), LOAD_TIME)


def outcome(vacancy, was_stored):
    return (
        "untouched"
        if vacancy["record_id"] is None
        else "updated" if was_stored else "inserted"
    )


def test_load_drops_invalid_batches_and_preserves_store_integrity(
    spark, data_dir, tmp_path
):
    accepted = [
        row for row in plain.filter_valid_batches(plain.feed(data_dir)) if row["valid"]
    ]
    expected = plain.summarize_vacancies(
        plain.loaded(plain.stored_vacancies(data_dir), accepted)
    )
    assert_same_rows(
        queries.load_feed_into_store(spark, data_dir, str(tmp_path)), expected
    )

    tables = Store(spark, str(tmp_path)).tables()
    assert_table_integrity(tables)
    # The edge-case data already has stored vacancies with an empty URL; the load must add no new violations.
    existing_violations = sum(
        row["vacancy_url"] == "" and row["record_id"] is None for row in expected
    )
    assert (
        store_violations(tables).select(F.sum("broken_rows")).first()[0]
        == existing_violations
    )
    assert tables[load.BATCH_LOG].select(F.sum("loaded_records")).first()[0] == len(
        accepted
    )
    reasons = [row["reason"] for row in rows_of(tables[load.QUARANTINE_LOG])]
    assert len(reasons) == len(plain.feed(data_dir)) - len(accepted)
    assert set(reasons) == {
        "unknown_source",
        "missing_fields",
        "broken_constraint",
        "dropped_batch",
    }


def test_reload_is_idempotent_except_for_audit_timestamps(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path)).create(awkward_dir)
    first = load.load(
        store,
        read_feed(spark, awkward_dir),
        load.LoadOptions(load_time=at("2026-10-01")),
    )
    second = load.load(
        store,
        read_feed(spark, awkward_dir),
        load.LoadOptions(load_time=at("2026-10-02")),
    )
    audit_columns = {
        "vacancies": ["updated_at"],
        "vacancy_skills": ["created_at"],
        "salary_info": ["created_at"],
    }
    for name in STORE_SCHEMAS:
        assert_same_rows(
            second.read(name), first.read(name), ignore=audit_columns.get(name, ())
        )
    assert (
        load.read_commit_log_rows(second, load.BATCH_LOG)
        .filter("new_vacancies > 0")
        .isEmpty()
    )

    # A salary row is recreated only if an intermediate record without a salary deleted it.
    histories = plain.group_by(
        (
            row
            for row in plain.filter_valid_batches(plain.feed(awkward_dir))
            if row["valid"]
        ),
        "key",
    )
    keys = {
        row["id"]: (row["source_name"], row["source_vacancy_id"])
        for row in rows_of(second.read("vacancies"))
    }
    recreated = {
        keys[row["vacancy_id"]]
        for row in rows_of(second.read("salary_info"))
        if row["created_at"] == at("2026-10-02")
    }
    assert recreated == {
        key
        for key, rows in histories.items()
        if rows[-1]["salary"] and not all(row["salary"] for row in rows)
    }


def test_failed_load_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path)).create()
    load.load(store, make_df(spark, "source_records", [record(1, payload("kept"))]))
    records_df = make_df(spark, "source_records", [record(2, payload("lost"))])
    failing_df = records_df.withColumn("payload", raise_error("gone").cast("string"))
    with pytest.raises(Exception, match="gone"):
        load.load(store, failing_df)
    assert [row["source_vacancy_id"] for row in rows_of(store.tables().vacancies)] == [
        "kept"
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_constraint_violation_drops_entire_batch_regardless_of_record_id_gaps(
    spark, tmp_path
):
    records = [
        record(1, payload("early")),
        record(10**6, payload("refused", salary_from=-1)),
    ]
    records += [
        record(2, payload("a"), batch_id=2),
        record(10**7, payload("b"), batch_id=2),
    ]
    snapshot = load.load(
        Store(spark, str(tmp_path)).create(), make_df(spark, "source_records", records)
    )
    assert sorted(
        row["source_vacancy_id"] for row in rows_of(snapshot.read("vacancies"))
    ) == ["a", "b"]
    reasons = {
        row["source_vacancy_id"]: row["reason"]
        for row in rows_of(snapshot.read(load.QUARANTINE_LOG))
    }
    assert reasons == {"early": "dropped_batch", "refused": "broken_constraint"}


def test_dry_run_reports_counts_without_writing(spark, data_dir):
    expected = []
    for rows in plain.group_by(plain.feed(data_dir), "batch_id").values():
        valid, loadable = (
            sum(row[flag] for row in rows) for flag in ("valid", "loadable")
        )
        counts = {
            "total_records": len(rows),
            "valid_records": valid,
            "invalid_records": len(rows) - valid,
        }
        counts |= {
            "refused_records": valid - loadable,
            "loaded_records": 0,
            "would_load": valid * (valid == loadable),
        }
        expected.append(
            rows[0]
            | counts
            | {
                "source_known": rows[0]["source_name"]
                in ("hh_ru", "habr_career", "superjob", "manual")
            }
        )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    folders_before = set(os.listdir(checkpoint_dir))
    assert_same_rows(queries.dry_run_load_summary(spark, data_dir), expected)
    assert set(os.listdir(checkpoint_dir)) == folders_before


def test_restart_skips_committed_batches_and_late_batch_does_not_overwrite(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path)).create()
    newer = record(
        1, payload("a", title="Newer"), batch_id=1, collected_at="2026-08-01"
    )
    older = record(
        2, payload("a", title="Older"), batch_id=2, collected_at="2026-07-01"
    )
    store.commit(
        load.prepare_pending_load(store, make_df(spark, "source_records", [newer]))
    )
    snapshot = store.commit(
        load.prepare_pending_load(
            store, make_df(spark, "source_records", [newer, older])
        )
    )
    assert [
        row["batch_id"]
        for row in rows_of(load.read_commit_log_rows(snapshot, load.BATCH_LOG))
    ] == [2]
    assert [row["title"] for row in rows_of(snapshot.read("vacancies"))] == ["Newer"]


def test_reclassifies_vacancies_using_taxonomy_rules_table(spark, data_dir, tmp_path):
    rules = plain.group_by(
        sorted(read_rows(data_dir, "taxonomy_rules"), key=lambda rule: rule["rule_id"]),
        "kind",
    )

    def match_codes(kind, *parts):
        text = " ".join(filter(None, parts))
        return [
            rule["code"]
            for rule in rules[kind]
            if plain.mentions(text, rule["term"], rule["later_term"])
        ]

    expected = []
    stored = plain.stored_vacancies(data_dir).values()
    for vacancy in (row for row in stored if row["raw"]):
        row = plain.describe(
            vacancy["raw"] | {"payload": vacancy["raw"]["source_payload"]}
        )
        role_code = [
            *match_codes("role", row["title"], row["role_hint"]),
            "other_data_role",
        ][0]
        level = [
            *match_codes(
                "seniority", row["title"], plain.clean(row["values"]["seniority_level"])
            ),
            "unknown",
        ][0]
        required = set(match_codes("skill", *row["items"]))
        optional = (
            set(match_codes("skill", row["title"], row["description_text"])) - required
        )
        expected.append(
            {
                "vacancy_id": vacancy["id"],
                "role_code": role_code,
                "seniority_level": level,
                "required_skills": ",".join(sorted(required)),
                "optional_skills": ",".join(sorted(optional)),
                "cohort_changed": (role_code, level)
                != (vacancy["role_code"], vacancy["seniority_level"]),
            }
        )
    assert_same_rows(
        queries.reload_with_new_rules(spark, data_dir, str(tmp_path)), expected
    )

    tables = Store(spark, str(tmp_path)).tables()
    assert_table_integrity(tables)
    without_metadata_df = tables.vacancies.join(
        tables.raw_source_metadata.select(col("vacancy_id").alias("id")),
        "id",
        "left_anti",
    )
    assert_same_rows(without_metadata_df, (row for row in stored if not row["raw"]))
