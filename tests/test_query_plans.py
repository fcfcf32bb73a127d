"""Tests for the physical plan properties that the jobs need to scale to large datasets."""

import re
from collections import Counter

import pytest

from tests.tables import payload
from vacancylake.insights import queries as insights
from vacancylake.marts import queries as marts
from vacancylake.plans import queries as plans
from vacancylake.plans.load import load
from vacancylake.quality import queries as quality
from vacancylake.records import queries as records
from vacancylake.records.normalize import normalize
from vacancylake.reports import queries as reports
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.tables import read_table, spread
from vacancylake.streaming.loading import PASSED_RECORDS_TABLE, deduplicate_new_records


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("query", "large_joins"),
    [
        (marts.top_skills_by_role, 1),
        (marts.skills_trend_monthly, 1),
        (marts.role_skill_distribution, 1),
        (marts.junior_roles_overview, 1),
        (marts.skill_salary_premium, 3),
        (reports.salary_premium_for_slice, 3),
        (insights.market_overview_cube, 1),
    ],
)
def test_mart_avoids_repeated_scans_and_python_udfs(
    spark, awkward_dir, final_plan, query, large_joins
):
    plan = final_plan(query(spark, awkward_dir))
    scan_counts = Counter(re.findall(r"FileScan .*?/(\w+)\.parquet", plan))
    assert scan_counts["salary_info"] <= 1 and scan_counts["vacancy_skills"] <= 1
    assert plan.count("SortMergeJoin [vacancy_id") == large_joins
    assert not re.search("Python|Cartesian|NestedLoop|description_text", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.top_skills_for_slice, "In(seniority_level, [intern,junior])"),
        (reports.trend_for_period, "LessThan(published_at,2026-0"),
    ],
)
def test_seniority_and_period_filters_are_pushed_down(
    spark, awkward_dir, final_plan, query, pushed
):
    scans = re.findall(
        r"FileScan .*/vacancies\.parquet.*", final_plan(query(spark, awkward_dir))
    )
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (reports.top_skills_for_slice, "vacancies"),
        (reports.skill_trends_for_slice, "vacancy_skills"),
    ],
)
def test_role_and_skill_semi_joins_filter_facts_before_shuffle(
    spark, awkward_dir, final_plan, query, table
):
    plan = final_plan(query(spark, awkward_dir))
    stages = [
        stage for stage in plan.split("Exchange ") if f"/{table}.parquet" in stage
    ]
    assert stages and all("LeftSemi" in stage for stage in stages)


def test_normalization_parses_each_payload_once_without_a_shuffle(
    spark, awkward_dir, final_plan
):
    plan = final_plan(
        normalize(read_table(spark, awkward_dir, "source_records")).filter(
            "is_loadable"
        )
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Exchange", plan)


def test_normalization_generators_only_wrap_column_references(
    spark, awkward_dir, final_plan
):
    plan = final_plan(
        normalize(read_table(spark, awkward_dir, "source_records")).filter(
            "is_loadable"
        )
    )
    assert (
        len(re.findall(r"\*\(\d+\) Generate explode\(array\(\w+#\d+\)\)", plan))
        == plan.count("Generate ")
        == 2
    )


def test_dry_run_does_not_clean_or_search_descriptions(spark, awkward_dir, final_plan):
    assert "description" not in final_plan(
        plans.dry_run_load_summary(spark, awkward_dir)
    )


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, 1, 10 * parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == parallelism


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.dashboard_filter_options, 1),
        (reports.dashboard_snapshot, 2),
        (quality.mart_readiness, 1),
    ],
)
def test_skill_links_are_joined_once_each_for_demand_and_premium(
    spark, awkward_dir, written_plans, query, scans
):
    query(spark, awkward_dir).write.format("noop").mode("append").save()
    assert sum("/vacancy_skills.parquet" in plan for plan in written_plans) == scans


def test_frequent_itemsets_do_not_recompute_earlier_levels(
    spark, sample_dir, written_plans
):
    assert (
        insights.frequent_skill_sets(spark, sample_dir).filter("set_size > 3").count()
        > 0
    )
    assert max(plan.count("Generate posexplode") for plan in written_plans) == 1


def test_load_reads_large_text_columns_of_latest_records_once(
    spark, awkward_dir, written_plans
):
    plans.load_feed_into_store(spark, awkward_dir)
    joins = [
        plan
        for plan in written_plans
        if re.search(r"Join \[collected_at#\d+, record_id", plan)
    ]
    read_counts = Counter(
        name
        for plan in joins
        for name in re.findall(r"[<,](description_text|payload):string", plan)
    )
    assert read_counts == {"description_text": 1, "payload": 1}


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_partially_aggregates_before_single_payload_shuffle(
    spark, awkward_dir, final_plan
):
    feed_df = read_table(spark, awkward_dir, "source_records")
    tables = open_output_tables(spark, None, "stream")
    snapshot = tables.publish(
        {
            PASSED_RECORDS_TABLE: deduplicate_new_records(
                feed_df.filter("record_id % 2 = 0"), tables.current()
            )
        }
    )
    plan = final_plan(deduplicate_new_records(feed_df, snapshot))
    payload_stage, checksum_stage = plan.split("Exchange hashpartitioning")[1:]
    assert "partial_min_by" in payload_stage and "payload" not in checksum_stage


def test_payloads_are_not_shuffled_when_duplicates_are_few(
    spark, awkward_dir, final_plan
):
    assert "Exchange hashpartitioning" not in final_plan(
        records.payload_checksums(spark, awkward_dir)
    )
