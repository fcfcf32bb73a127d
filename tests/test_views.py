"""Test that catalog views match the marts and switch snapshots atomically across sessions."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pytest

from tests.tables import (
    assert_same_rows,
    make_df,
    link,
    payload,
    record,
    role,
    salary,
    skill,
    store_tables,
    vacancy,
)
from vacancylake.marts import MARTS, SALARY_MARTS
from vacancylake.plans.load import load
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.store.catalog import STATE_VIEW_NAME, define_views
from vacancylake.store.compaction import compact
from vacancylake.store.store import Store


def test_commits_are_visible_across_sessions(spark, tmp_path):
    store_path = str(tmp_path / "a `store's` [1] 100%")
    with pytest.raises(FileNotFoundError):
        Store(spark, store_path).tables()
    Store(spark.newSession(), store_path).create().expose("market")
    top_skills_sql = "SELECT skill_slug, vacancy_share FROM market.top_skills_by_role"
    assert spark.sql(top_skills_sql).isEmpty()

    for slug in ("sql", "git"):
        load(
            Store(spark, store_path),
            make_df(spark, "source_records", [record(1, payload("a", skills=slug))]),
        )
        assert spark.sql(top_skills_sql).collect() == [(slug, 1.0)]
    compact(Store(spark, store_path).create().expose("market"))
    reader = spark.newSession()
    counts = [
        reader.table(f"market.{name}").count() for name in (*STORE_SCHEMAS, *MARTS)
    ]
    assert counts == [1, 2, 1, 0, 1, 1, 1, 1, 1, 0, 0]


def test_views_match_marts(spark, data_dir, tmp_path):
    tables = Store(spark, str(tmp_path)).create(data_dir).expose("compared").tables()
    for name, mart in MARTS.items():
        assert spark.table(f"compared.{name}").dtypes == mart(tables).dtypes
        assert_same_rows(spark.table(f"compared.{name}"), mart(tables))


def test_computes_medians_across_bands_without_percentile_buffer(
    spark, tmp_path, like_a_cluster, final_plan
):
    # The two middle salaries with the skill are many bands apart; only salaries without it fall in between.
    salary_by_vacancy = {1: 0, 2: 10.01, 3: 50_000, 4: 60_000, 5: 900_000, 6: 900_000}
    tables = store_tables(
        spark,
        job_roles=[role(1, "analyst")],
        skills=[skill(1, "sql")],
        vacancies=[*map(vacancy, range(1, 8)), vacancy(8, seniority_level="intern")],
        salary_info=[salary(*entry) for entry in salary_by_vacancy.items()],
        vacancy_skills=[link(vacancy_id, 1) for vacancy_id in (2, 5, 7)],
    )
    Store(spark, str(tmp_path)).create().expose("banded").fill(tables, checked=())
    overview = spark.sql(
        "SELECT seniority_level, total_vacancies, median_salary_mid FROM banded.junior_roles_overview"
    )
    assert sorted(overview.collect()) == [("intern", 1, None), ("junior", 7, 55_000)]
    (premium,) = spark.table("banded.skill_salary_premium").collect()
    assert (premium.median_salary_with_skill, premium.median_salary_without_skill) == (
        450_005.005,
        55_000,
    )
    for name in SALARY_MARTS:
        plan = final_plan(spark.table(f"banded.{name}"))
        assert not re.search(
            r"percentile|median\(|description_text|Exchange hashpartitioning\(vacancy_id",
            plan,
        )


@pytest.fixture(scope="module")
def two_states(spark, tmp_path_factory):
    """Return snapshots with one and two vacancies. Each vacancy has one skill link, so the row counts always match."""
    store = Store(spark, str(tmp_path_factory.mktemp("switched"))).create()
    return [
        load(
            store,
            make_df(spark, "source_records", [record(n, payload(n, skills="sql"))]),
        )
        for n in (1, 2)
    ]


ROW_COUNTS_SQL = "SELECT (SELECT count(*) FROM {0}.vacancies), (SELECT count(*) FROM {0}.vacancy_skills)"


def test_query_analyzed_before_commit_reads_original_snapshot(spark, two_states):
    define_views(two_states[0], "begun")
    pre_commit_df = spark.newSession().sql(ROW_COUNTS_SQL.format("begun"))
    define_views(two_states[1], "begun")
    assert (
        pre_commit_df.first(),
        spark.sql(ROW_COUNTS_SQL.format("begun")).first(),
    ) == ((1, 1), (2, 2))


def test_reader_sees_consistent_snapshot_after_each_view_update(
    spark, two_states, monkeypatch
):
    define_views(two_states[0], "stopped")
    reader = spark.newSession()
    original_sql = spark.sql
    observed = []

    def execute_and_record_counts(statement):
        result = original_sql(statement)
        if statement.startswith("ALTER"):
            observed.append(
                (
                    STATE_VIEW_NAME in statement,
                    *reader.sql(ROW_COUNTS_SQL.format("stopped")).first(),
                )
            )
        return result

    monkeypatch.setattr(spark, "sql", execute_and_record_counts)
    define_views(two_states[1], "stopped")
    assert set(observed[:-1]) == {(False, 1, 1)} and observed[-1] == (True, 2, 2)


def test_snapshot_isolation_during_concurrent_view_updates(spark, two_states):
    define_views(two_states[0], "raced")
    reader = spark.newSession()
    snapshots = cycle(two_states)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: Counter(
                tuple(reader.sql(ROW_COUNTS_SQL.format("raced")).first())
                for _ in range(15)
            )
        )
        while not future.done():
            define_views(next(snapshots), "raced")
    assert future.result().keys() <= {(1, 1), (2, 2)}
