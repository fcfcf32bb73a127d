"""Test that compaction preserves all rows and keeps joins, filters, searches and loads efficient."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.tables import (
    assert_same_rows,
    make_df,
    payload,
    make_raw_row,
    record,
    rows_of,
    store_tables,
    vacancy,
)
from vacancylake import marts
from vacancylake.functions import documents
from vacancylake.operators.lookups import filter_by_keys
from vacancylake.plans.load import BATCH_LOG, load
from vacancylake.plans.queries import compact_store
from vacancylake.quality import payloads
from vacancylake.quality.queries import PROMOTED_WITH_RELOCATION
from vacancylake.reports import slices
from vacancylake.reports.drill_down import get_vacancy_details
from vacancylake.schemas import STORE_SCHEMAS, VACANCY_ID_COLUMNS
from vacancylake.sources.scratch import materialize
from vacancylake.store import layout
from vacancylake.store.compaction import compact
from vacancylake.store.nested import nested_vacancies
from vacancylake.store.store import Store

VACANCY_SHUFFLE_PATTERN = r"Exchange hashpartitioning\((vacancy_)?id#\d+L, \d+\), (\w+)"


@pytest.fixture(scope="module")
def states(spark, awkward_dir, tmp_path_factory):
    """Return store snapshots after two loads, after compaction, and after one more load."""
    store = Store(
        spark, str(tmp_path_factory.mktemp("compacted") / "odd name [1] 100%")
    ).create(awkward_dir)
    payload_texts = [
        payload("1", skills="git", salary_from=10),
        payload("new", skills="sql"),
        payload("1", skills="python"),
    ]
    feeds = [
        make_df(spark, "source_records", [record(n, text)])
        for n, text in enumerate(payload_texts)
    ]
    load(store, feeds[0])
    return {
        "loaded": load(store, feeds[1]),
        "compacted": compact(store, 5),
        "loaded again": load(store, feeds[2]),
    }


def test_monthly_loads_with_compaction_match_single_load(spark, data_dir, tmp_path):
    def compute_metrics(rows):
        salaries = [
            salary
            for row in rows
            if (salary := plain.comparable_salary(row["salary"])) is not None
        ]
        payload_texts = [row["raw"]["source_payload"] for row in rows if row["raw"]]
        return {
            "vacancy_count": len(rows),
            "active_count": sum(row["is_active"] for row in rows),
            "salary_count": sum(bool(row["salary"]) for row in rows),
            "link_count": sum(len(row["links"]) for row in rows),
            "raw_count": len(payload_texts),
            "payload_matches": sum(
                plain.contains(json.loads(text), PROMOTED_WITH_RELOCATION)
                for text in payload_texts
            ),
            "salary_sum": sum(salaries) if salaries else None,
        }

    loaded = plain.loaded(
        plain.stored_vacancies(data_dir),
        plain.filter_valid_batches(plain.feed(data_dir)),
    )
    groups = plain.group_by(
        loaded.values(),
        lambda row: (plain.month_of(row), row["role_code"], row["seniority_level"]),
    )
    expected = (
        rows[0] | {"month_start": month} | compute_metrics(rows)
        for (month, *_), rows in groups.items()
    )
    assert_same_rows(compact_store(spark, data_dir, str(tmp_path)), expected)

    store = Store(spark, str(tmp_path))
    months = {row["collected_at"].strftime("%Y-%m") for row in plain.feed(data_dir)}
    assert store.current().read(BATCH_LOG).select(
        "store_version"
    ).distinct().count() == len(months)
    assert store.unused_folders() == []


def test_compaction_preserves_rows_and_allows_further_loads(states):
    for name in (*STORE_SCHEMAS, BATCH_LOG):
        assert_same_rows(states["compacted"].read(name), states["loaded"].read(name))
    before_df, after_df = (
        nested_vacancies(states[name].as_tables())
        for name in ("compacted", "loaded again")
    )
    (changed_row,) = rows_of(after_df.exceptAll(before_df))
    assert (
        changed_row["salary"],
        [link["skill_slug"] for link in changed_row["skill_list"]],
    ) == (None, ["python"])
    assert after_df.count() == before_df.count()


def test_cleanup_preserves_data_after_failed_compaction_and_skips_other_runs(
    spark, awkward_dir, tmp_path
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    Store(spark, str(tmp_path)).create(awkward_dir)
    previous_run_dirs = set(tmp_path.glob("*/v*"))
    store = Store(spark, str(tmp_path))
    snapshot = load(
        store, make_df(spark, "source_records", [record(1, payload("new"))])
    )
    expected = rows_of(snapshot.read("vacancies"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(layout.BucketedReplace, "write", raise_disk_full)
        compact(store)
    store.free_space()
    assert_same_rows(store.tables().vacancies, expected)

    compact(store)
    compact(store)
    assert_same_rows(snapshot.read("vacancies"), expected)
    store.free_space()
    assert set(map(Path.from_uri, store.unused_folders())) == previous_run_dirs
    assert_same_rows(store.tables().vacancies, expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        marts.top_skills,
        marts.entry_level_overview,
        marts.salary_premium,
        nested_vacancies,
    ],
)
def test_compacted_tables_join_without_a_shuffle(states, final_plan, job):
    plan = final_plan(job(states["compacted"].as_tables()))
    assert "SortMergeJoin [vacancy_id" in plan
    assert not re.search(VACANCY_SHUFFLE_PATTERN, plan)


@pytest.mark.parametrize("job", [marts.top_skills, marts.salary_premium])
def test_only_rows_loaded_after_compaction_are_shuffled(states, final_plan, job):
    plan = final_plan(job(states["loaded again"].as_tables()))
    assert {
        shuffle_origin
        for _, shuffle_origin in re.findall(VACANCY_SHUFFLE_PATTERN, plan)
    } == {"REPARTITION_BY_NUM"}


def test_month_filter_prunes_to_one_partition(spark, states, configure, final_plan):
    configure({"spark.sql.adaptive.enabled": "false"})
    tables = Store(spark, states["compacted"].folder).expose("sliced").tables()
    for df in (
        slices.skill_trends(tables, slices.Selection(period="2026-03")),
        get_vacancy_details(tables, "data_analyst", "sql", months=["2026-03"]),
        spark.sql(
            "SELECT * FROM sliced.skills_trend_monthly WHERE month_start = '2026-03-01'"
        ),
    ):
        scans = re.findall(
            r"Index\((\d+) paths\).*/vacancies/v\d+-\w+(.*?)\],", final_plan(df)
        )
        assert set(scans) == {("1", "/month_start=2026-03-01")}


@pytest.mark.parametrize("name", VACANCY_ID_COLUMNS)
def test_vacancy_lookup_prunes_to_one_bucket(states, configure, final_plan, name):
    # Bucket pruning applies either way, but only a bucketed scan reports it in the plan.
    configure({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    plan = final_plan(
        states["loaded again"].read(name).filter(col(VACANCY_ID_COLUMNS[name]) == 7)
    )
    assert "SelectedBucketsCount: 1 out of 5" in plan


def test_search_reuses_payloads_parsed_by_an_earlier_process(
    spark, tmp_path, final_plan, monkeypatch
):
    payload_texts = [
        '{"pay": 1.50, "Pay": 2}',
        '{"pay": "1.5"}',
        '{"pay": 1.5}',
        '{"pay": 0, "pay": 15e-1}',
        "[1]",
        '{"": 1}',
    ]
    raw_rows = [
        make_raw_row(id, None) | {"source_payload": text}
        for id, text in enumerate(payload_texts)
    ]
    store = Store(spark, str(tmp_path))
    store.fill(
        store_tables(
            spark, vacancies=map(vacancy, range(6)), raw_source_metadata=raw_rows
        ),
        checked=(),
    )
    load(store, make_df(spark, "source_records", [record(1, payload("6", pay=1.5))]))
    monkeypatch.setattr(documents, "_NUMBER_MARK", "number_of_a_later_process")

    matched_df = payloads.search(store.tables(), {"pay": 1.5})
    assert sorted(row.source_vacancy_id for row in matched_df.collect()) == [
        "0",
        "2",
        "3",
        "6",
    ]
    (base_read_schema,) = re.findall(
        r"/raw_source_metadata/v.*ReadSchema: (.*)", final_plan(matched_df)
    )
    assert "variant" in base_read_schema and "source_payload" not in base_read_schema
    unparsed_df = (
        store.tables()
        .with_derived("raw_source_metadata")
        .filter("unparsed_payload IS NOT NULL")
    )
    assert unparsed_df.count() == 3


BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}


def get_metric_values(df, metric):
    """Return a metric's values across all physical plan nodes. `df` must have already run with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    ]


def test_selective_lookup_shuffles_about_one_stored_row_per_key(
    spark, configure, like_a_cluster
):
    configure(BLOOM_FILTER_CONF | {"spark.sql.adaptive.enabled": "false"})
    stored_df = materialize(
        spark.range(200_000).selectExpr("'manual' AS source", "string(id) AS key"),
        "stored",
    )
    matched_df = filter_by_keys(
        stored_df, materialize(stored_df.filter("int(key) % 1000 = 0"), "keys")
    )
    assert len(matched_df.collect()) == 200
    assert get_metric_values(matched_df, "shuffleRecordsWritten") == pytest.approx(
        [200, 200], abs=5
    )


def test_all_load_lookups_use_bloom_filters_on_join_keys(
    spark, awkward_dir, tmp_path, configure, written_plans
):
    configure(BLOOM_FILTER_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, str(tmp_path)).create(awkward_dir)
    written_plans.clear()
    load(store, make_df(spark, "source_records", [record(1, payload("1"))]))
    for table, key in (
        ("vacancies", "source_vacancy_id"),
        ("salary_info", "vacancy_id"),
        ("raw_source", "vacancy_id"),
    ):
        (plan,) = (
            plan for plan in written_plans if re.search(rf"/{table}\w*/v1-", plan)
        )
        assert re.search(rf"Filter .*might_contain\(.*xxhash64\({key}#", plan)
