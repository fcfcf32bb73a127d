"""Tests for store commits, constraints, seeding, vacancy closing, code merging and purging."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_distinct, lit, raise_error

from tests import plain
from tests.tables import (
    assert_same_rows,
    assert_table_integrity,
    at,
    make_df,
    link,
    payload,
    read_rows,
    record,
    role,
    rows_of,
    run_sql,
    salary,
    skill,
    store_tables,
    vacancy,
)
from vacancylake.definitions import sql_definition
from vacancylake.marts import DEMAND_MARTS, top_skills
from vacancylake.plans.load import load
from vacancylake.plans.reclassify import reclassify
from vacancylake.quality.constraints import ConstraintViolationError
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import StoreTables, read_table
from vacancylake.sources.versioned import (
    Append,
    CommitConflictError,
    Replace,
    VersionedTables,
)
from vacancylake.store import queries, registry, staged
from vacancylake.store.closing import close_unseen
from vacancylake.store.compaction import compact_folders
from vacancylake.store.folding import CodeMappings, merge_codes
from vacancylake.store.memory import VacancyStateTable
from vacancylake.store.purge import purge_closed
from vacancylake.store.state import RECENT_TABLES, StoreState
from vacancylake.store.store import Store


def ids(df):
    return sorted(row["id"] for row in rows_of(df))


def test_commits_are_atomic_with_snapshot_isolation(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    snapshot_df = tables.publish({"a": spark.range(1), "b": spark.range(2)}).read("a")

    failing_df = spark.range(1).filter(raise_error("disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        tables.publish({"a": spark.range(5), "b": failing_df})
    assert ids(tables.current().read("a")) == [0]

    tables.publish({"a": spark.range(3)})
    assert [ids(df) for df in (snapshot_df, *map(tables.current().read, "ab"))] == [
        [0],
        [0, 1, 2],
        [0, 1],
    ]


def test_second_concurrent_commit_raises_conflict(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    first, second = (
        tables.prepare(tables.current(), {"a": Replace(spark.range(size))})
        for size in (1, 2)
    )
    tables.commit(first)
    with pytest.raises(CommitConflictError):
        tables.commit(second)
    assert ids(tables.current().read("a")) == [0]


def test_load_writes_only_upserted_rows_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path / "odd name [1] 100%")).create(awkward_dir)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    existing = read_rows(awkward_dir, "vacancies")[0]
    update = record(
        1,
        payload(existing["source_vacancy_id"], title="Anew"),
        source_name=existing["source_name"],
    )
    loaded = load(store, make_df(spark, "source_records", [update]))
    assert all(file.read_bytes() == content for file, content in original_files.items())
    assert loaded.read(RECENT_TABLES["vacancies"]).select(
        "id", "load_no"
    ).collect() == [(existing["id"], loaded.version)]
    assert [
        row.title
        for row in loaded.read("vacancies")
        .filter(col("id") == existing["id"])
        .collect()
    ] == ["Anew"]


def test_later_load_supersedes_rows_per_vacancy_and_table(spark, tmp_path):
    def commit_and_read(build_changes, **tables):
        base = store.current()
        dfs = {name: make_df(spark, name, rows) for name, rows in tables.items()}
        committed = store.commit(
            store.prepare(base, build_changes(base, dfs))
        ).as_tables()
        projections = (
            committed.vacancies["id", "title"],
            committed.salary_info["vacancy_id", "salary_from"],
        )
        return [
            sorted(df.collect())
            for df in (*projections, committed.vacancy_skills["vacancy_id", "skill_id"])
        ]

    store = Store(spark, str(tmp_path))
    initial = {
        "vacancies": [vacancy(1, title="a"), vacancy(2, title="a")],
        "vacancy_skills": [link(1, 7), link(2, 7)],
    }
    store.fill(
        store_tables(spark, **initial, salary_info=[salary(1, 10), salary(2, 20)]),
        checked=(),
    )

    without_salary = commit_and_read(
        StoreState.revised, vacancies=[vacancy(1, title="b")], salary_info=[]
    )
    assert without_salary == [[(1, "b"), (2, "a")], [(2, 20)], [(1, 7), (2, 7)]]
    seeded = commit_and_read(
        StoreState.extended,
        salary_info=[salary(1, 11)],
        vacancy_skills=[link(1, 8), link(2, 8)],
    )
    assert seeded == [
        [(1, "b"), (2, "a")],
        [(1, 11), (2, 20)],
        [(1, 7), (1, 8), (2, 7), (2, 8)],
    ]
    relinked = commit_and_read(
        StoreState.revised,
        vacancies=[vacancy(1, title="c")],
        vacancy_skills=[link(1, 9)],
    )
    assert relinked == [
        [(1, "c"), (2, "a")],
        [(1, 11), (2, 20)],
        [(1, 9), (2, 7), (2, 8)],
    ]


def test_store_is_self_contained_and_relocatable(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path / "here"))
    store.fill(StoreTables.in_folder(spark, awkward_dir), checked=())
    load(
        store, make_df(spark, "source_records", [record(1, payload("1", skills="SQL"))])
    )
    expected = {name: rows_of(store.tables()[name]) for name in STORE_SCHEMAS}
    new_dir = (tmp_path / "here").rename(tmp_path / "there")
    moved_tables = Store(spark, str(new_dir)).tables()
    for name, rows in expected.items():
        assert_same_rows(moved_tables[name], rows)
        assert all(
            Path.from_uri(file).is_relative_to(new_dir)
            for file in moved_tables[name].inputFiles()
        )
    assert not any(
        ".parquet" in manifest.read_text()
        for manifest in new_dir.glob("_versions/*.json")
    )


def test_compaction_preserves_rows_and_commit_metadata(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    for start in (0, 20):
        tables.commit(
            tables.prepare(
                tables.current(),
                {"a": Append(spark.range(start, start + 20))},
                {"at": start},
            )
        )
    compacted = compact_folders(tables)
    assert (ids(compacted.read("a")), compacted.notes) == ([*range(40)], {"at": 20})
    assert len(compacted.read("a").inputFiles()) == 1


def test_state_table_compaction_keeps_latest_row_per_vacancy(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    for record_id, key in enumerate("abaca"):
        batch_df = make_df(spark, "source_records", [record(record_id, "")]).withColumn(
            "source_vacancy_id", lit(key)
        )
        state_table = VacancyStateTable(tables.current(), "seen")
        tables.commit(
            tables.prepare(state_table.base, state_table.remembering(batch_df))
        )
    state_df = (
        compact_folders(tables, memories=["seen"])
        .read("seen")
        .select("source_vacancy_id", "record_id")
    )
    assert sorted(state_df.collect()) == [("a", 4), ("b", 1), ("c", 3)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with ScratchSpace(spark) as scratch:
        (file,) = scratch.keep(spark.range(0, 1, 1, 1)).inputFiles()
        assert Path.from_uri(file).is_relative_to(checkpoint_dir)
    assert not Path.from_uri(file).exists()
    assert os.path.isdir(checkpoint_dir)


@pytest.mark.parametrize(
    ("name", "group", "broken"),
    [("Pilot", "aviation", "role_group"), ("Data Analyst", "data", "role_name")],
)
def test_all_write_paths_enforce_role_constraints(spark, tmp_path, name, group, broken):
    store = Store(spark, str(tmp_path))
    before = store.fill(store_tables(spark, job_roles=[role(1, "data_analyst")]))
    rule = {
        "rule_id": 1,
        "kind": "role",
        "code": "pilot",
        "display_name": name,
        "category": group,
        "term": "pilot",
    }
    rules_df = make_df(spark, "taxonomy_rules", [rule])

    with pytest.raises(ConstraintViolationError, match=broken):
        reclassify(store, rules_df)
    with pytest.raises(ConstraintViolationError, match=broken):
        store.fill(
            store_tables(
                spark,
                job_roles=[role(1, "data_analyst"), role(2, "pilot", name, group)],
            )
        )
    result = registry.register(store, registry.candidates_from_rules(rules_df))
    assert (result.committed, result.codes.collect()) == (
        False,
        [("role", "pilot", [broken])],
    )
    assert store.current().version == before.version


def test_closing_skips_vacancies_seen_at_cutoff_and_is_idempotent(spark, tmp_path):
    cutoff, now = at("2026-04-01"), at("2026-10-01")
    stored = [
        vacancy(1),
        vacancy(2),
        vacancy(3),
        vacancy(4, collected_at=cutoff),
        vacancy(5, is_active=False),
    ]
    payloads = [
        payload(2, salary_from=-1),
        payload(3, title=None),
        payload(5),
        payload(6),
    ]
    feed_df = make_df(
        spark,
        "source_records",
        [record(n, text, collected_at="2026-04-01") for n, text in enumerate(payloads)],
    )
    store = Store(spark, str(tmp_path))
    store.fill(
        store_tables(spark, vacancies=stored, vacancy_skills=[link(1, 7)]), checked=()
    )

    for run_time, stale_outcome in (
        (now, "closed"),
        (at("2026-11-01"), "already_closed"),
    ):
        outcomes = [
            row.outcome
            for row in close_unseen(store, feed_df, cutoff, run_time)
            .orderBy("id")
            .collect()
        ]
        assert outcomes == [
            stale_outcome,
            "open",
            stale_outcome,
            "open",
            "already_closed",
        ]
    expected = [
        row | {"is_active": False, "updated_at": now} if row["id"] in (1, 3) else row
        for row in stored
    ]
    assert_same_rows(
        store.current().read("vacancies"), make_df(spark, "vacancies", expected)
    )
    assert store.current().read("vacancy_skills").count() == 1


def test_closing_uses_latest_timestamp_across_store_and_feed(spark, data_dir):
    feed_by_key = plain.group_by(
        (row for row in plain.feed(data_dir) if row["valid"]), "key"
    )
    expected = []
    for row in read_rows(data_dir, "vacancies"):
        observations = [
            row,
            *feed_by_key.get((row["source_name"], row["source_vacancy_id"]), []),
        ]
        last_seen = max(observation["collected_at"] for observation in observations)
        outcome = (
            "already_closed"
            if not row["is_active"]
            else "closed" if last_seen < queries.UNSEEN_CUTOFF else "open"
        )
        updates = (
            {"is_active": False, "updated_at": queries.RUN_TIME}
            if outcome == "closed"
            else {}
        )
        expected.append(
            row
            | {"vacancy_id": row["id"], "last_seen_at": last_seen, "outcome": outcome}
            | updates
        )
    assert_same_rows(queries.close_unseen_vacancies(spark, data_dir), expected)


def test_seeding_preserves_existing_rows_and_is_idempotent(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path)).create(data_dir)
    staged_df = read_table(spark, data_dir, "staged_vacancies")
    first = staged.insert_if_absent(store, staged_df)
    second = staged.insert_if_absent(store, staged_df)
    assert_table_integrity(store.tables())
    for name in STORE_SCHEMAS:
        assert read_table(spark, data_dir, name).exceptAll(first.read(name)).isEmpty()
        assert_same_rows(second.read(name), first.read(name))

    valid_ids = set(
        run_sql(data_dir, sql_definition("sound_entries"))["entry_id"].to_pylist()
    )
    rejected_ids = {
        row["entry_id"] for row in rows_of(second.read(staged.REJECTED_ENTRIES_TABLE))
    }
    assert (
        rejected_ids
        == {row["entry_id"] for row in read_rows(data_dir, "staged_vacancies")}
        - valid_ids
    )


def test_flattening_keeps_latest_entry_with_stable_surrogate_keys(spark, data_dir):
    entries = (
        run_sql(data_dir, sql_definition("sound_entries"))
        .sort_by("entry_id")
        .to_pylist()
    )
    expected = (
        entry
        | items[0]
        | {"salary_mid": plain.midpoint(entry["salary"])}
        | {"parser_version": entry["lineage"] and entry["lineage"]["parser_version"]}
        for entry in {
            (entry["source_name"], entry["source_vacancy_id"]): entry
            for entry in entries
        }.values()
        for items in plain.group_by(entry["skill_list"] or [], "skill_slug").values()
    )
    result_df = queries.flatten_staged_vacancies(spark, data_dir)
    keys = {
        "vacancy_id": ["source_name", "source_vacancy_id"],
        "role_id": ["role_code"],
        "skill_id": ["skill_slug"],
    }
    assert_same_rows(result_df, expected, ignore=keys)
    assert_same_rows(queries.flatten_staged_vacancies(spark, data_dir), result_df)
    for surrogate_key, natural_key in keys.items():
        counts = [
            count_distinct(*columns)
            for columns in ([surrogate_key], natural_key, [surrogate_key, *natural_key])
        ]
        assert len(set(result_df.select(counts).first())) == 1


def test_purge_leaves_no_orphans_and_does_not_change_marts(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path)).create(data_dir)
    purge_closed(store, queries.PURGE_CUTOFF)
    assert_table_integrity(store.tables())
    assert_same_rows(
        top_skills(store.tables()), top_skills(StoreTables.in_folder(spark, data_dir))
    )
    assert (
        queries.purge_closed_vacancies(spark, data_dir, store_dir=str(tmp_path))
        .filter("rows_deleted > 0")
        .isEmpty()
    )


def test_merge_codes_resolves_chains_skips_unknown_codes_and_is_idempotent(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    slugs = ["ml", "boosting", "deep", "go", "golang", "unused"]
    links = [
        link(1, 1, False),
        link(1, 3, True) | {"match_source": "llm"},
        link(1, 2, False),
        link(3, 4),
    ]
    links += [
        link(2, 3, False),
        link(2, 2, False) | {"match_source": "title"},
        link(2, 5),
    ]
    initial = {
        "job_roles": [role(1, "analyst"), role(2, "bi")],
        "skills": [
            skill(skill_id, slug) for skill_id, slug in enumerate(slugs, start=1)
        ],
        "vacancies": [
            vacancy(1),
            vacancy(2),
            vacancy(3),
            vacancy(4, role_id=2, is_active=False),
        ],
        "salary_info": [salary(1, 100)],
    }
    store.fill(store_tables(spark, **initial, vacancy_skills=links))
    with pytest.raises(ValueError, match="into itself"):
        merge_codes(store, CodeMappings(skills={"go": "golang", "golang": "go"}))

    mappings = CodeMappings(
        roles={"bi": "analyst", "pilot": "analyst"},
        skills={"deep": "boosting", "boosting": "ml", "golang": "Go", "go": "go"},
    )
    merged = merge_codes(store, mappings, at("2026-10-01"))
    tables = merged.as_tables()
    assert_table_integrity(tables)
    assert sorted(tables.vacancy_skills.drop("created_at").collect()) == [
        (1, 1, True, "llm"),
        (2, 1, False, "title"),
        (2, 5, True, "description"),
        (3, 4, True, "description"),
    ]
    assert (ids(tables.job_roles), ids(tables.skills), tables.salary_info.count()) == (
        [1],
        [1, 4, 5, 6],
        1,
    )
    assert ids(tables.vacancies.filter("role_id = 1 AND updated_at > created_at")) == [
        1,
        2,
        4,
    ]
    assert merge_codes(store, mappings).version == merged.version


def test_feed_vacancy_lookup_returns_stored_state(spark, data_dir):
    stored = plain.stored_vacancies(data_dir)
    expected = []
    for key, feed_rows in plain.group_by(
        (row for row in plain.feed(data_dir) if row["valid"]), "key"
    ).items():
        row = stored.get(key, {})
        state = {
            name: row.get(name)
            for name in ("role_code", "seniority_level", "is_active", "collected_at")
        } | {
            "vacancy_id": row.get("id"),
            "salary_mid": plain.midpoint(row.get("salary")),
            "link_count": len(row["links"]) if row else None,
            "parser_version": (row.get("raw") or {}).get("parser_version"),
        }
        stats = {
            "record_count": len(feed_rows),
            "last_sent_at": max(feed_row["collected_at"] for feed_row in feed_rows),
        }
        expected.append(feed_rows[0] | state | stats)
    assert_same_rows(queries.look_up_feed_vacancies(spark, data_dir), expected)
