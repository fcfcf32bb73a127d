"""Test streaming jobs against reference implementations, covering restarts, late records and micro-batch retries."""

import os
import shutil
from datetime import UTC, timedelta
from functools import partial

import pytest

from tests import plain
from tests.tables import (
    assert_same_rows,
    at,
    make_df,
    payload,
    record,
    rows_of,
    run_queries_concurrently,
)
from vacancylake.sources.inbox import Inbox, append_to_feed, read_feed_stream
from vacancylake.sources.versioned import VersionedTables
from vacancylake.streaming import loading, monitors, queries, replay
from vacancylake.streaming.replay import ReplayRate

STREAMS = [name for name in dir(queries) if name.startswith("stream_")]


@pytest.fixture(scope="module")
def backfilled(spark, data_dir):
    """Return a lookup of stream results by name. The salary change stream runs separately with different settings."""
    streams = {
        name: getattr(queries, name)
        for name in STREAMS
        if name != "stream_salary_changes"
    }
    results = run_queries_concurrently(spark, data_dir, streams)
    return lambda name: spark.createDataFrame(results[name].result())


def count_validation_results(records):
    return {
        "total_records": len(records),
        "invalid_records": sum(not row["valid"] for row in records),
        "refused_records": sum(row["valid"] and not row["loadable"] for row in records),
    }


def test_store_keeps_latest_record_per_vacancy(backfilled, data_dir):
    expected = plain.summarize_vacancies(
        plain.loaded(plain.stored_vacancies(data_dir), plain.feed(data_dir))
    )
    assert_same_rows(backfilled("stream_load_store"), expected)


def test_each_file_is_ingested_exactly_once(backfilled, data_dir):
    files_by_source_day = plain.group_by(
        plain.deliveries(data_dir),
        lambda file: (file["source_name"], file["collected_at"].astimezone(UTC).date()),
    )
    expected = []
    for (source, day), files in files_by_source_day.items():
        records = [row for file in files for row in file["records"]]
        counts = {
            "file_count": len(files),
            "failed_files": sum(bool(file["problem"]) for file in files),
        }
        counts["landed_records"] = sum(row["loadable"] for row in records)
        expected.append(
            {"source_name": source, "collected_day": day}
            | counts
            | count_validation_results(records)
        )
    assert_same_rows(backfilled("stream_file_drops"), expected)


def test_skill_trend_retracts_superseded_records(backfilled, data_dir):
    expected = plain.demand(plain.loaded({}, plain.feed(data_dir)), monthly=True)
    assert_same_rows(backfilled("stream_skill_trend"), expected)


def test_each_record_counts_in_seven_sliding_windows(backfilled, data_dir):
    midnight = {"hour": 0, "minute": 0, "second": 0, "microsecond": 0}
    windowed_rows = (
        row
        | {
            "window_start": row["collected_at"].replace(**midnight)
            - timedelta(days=days_back)
        }
        for row in plain.feed(data_dir)
        for days_back in range(7)
    )
    expected = (
        rows[0]
        | count_validation_results(rows)
        | {
            "unreadable_records": sum(row["document"] is None for row in rows),
            "error_share": plain.share(
                sum(not row["loadable"] for row in rows), len(rows)
            ),
        }
        for rows in plain.group_by(
            windowed_rows, lambda row: (row["source_name"], row["window_start"])
        ).values()
    )
    assert_same_rows(backfilled("stream_feed_health"), expected)


def test_resent_records_are_deduplicated_across_restarts(backfilled, data_dir):
    expected = (
        rows[0]
        | {
            "passed_records": len(set(map(plain.content_of, rows))),
            "distinct_titles": len({row["title"] for row in rows}),
        }
        for rows in plain.group_by(
            (row for row in plain.feed(data_dir) if row["valid"]), "key"
        ).values()
    )
    assert_same_rows(backfilled("stream_drop_resends"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_salary_changes_ignore_stale_records_and_missing_salaries(spark, data_dir):
    latest_collected_at = {}
    last_salary = {}
    events = []
    for row in sorted(plain.feed(data_dir), key=lambda row: row["record_id"]):
        key = row["key"]
        mid = plain.comparable_salary(row["salary"])
        if not row["loadable"] or row["collected_at"] < latest_collected_at.get(
            key, row["collected_at"]
        ):
            continue
        latest_collected_at[key] = row["collected_at"]
        if mid is not None:
            if last_salary.get(key, mid) != mid:
                events.append(
                    row
                    | {
                        "previous_mid": last_salary[key],
                        "salary_mid": mid,
                        "mid_change": mid - last_salary[key],
                    }
                )
            last_salary[key] = mid
    assert events
    assert_same_rows(queries.stream_salary_changes(spark, data_dir), events)


PACES = [
    ReplayRate(deliveries=1, max_files=1),
    ReplayRate(deliveries=3, max_files=2),
    ReplayRate(deliveries=7, max_files=None),
]


@pytest.fixture(scope="module")
def paced_results(spark, awkward_dir):
    """Run every stream at every replay rate, with each delivery partitioned into three files."""
    runs = {
        (name, rate): partial(getattr(queries, name), pace=rate)
        for rate in PACES[::-1]
        for name in STREAMS
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            replay, "spread", lambda records: records.repartition(3, "record_id")
        )
        return run_queries_concurrently(spark, awkward_dir, runs)


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_micro_batch_boundaries(paced_results, name):
    first, *others = (
        sorted(map(repr, paced_results[name, rate].result().to_pylist()))
        for rate in PACES
    )
    assert first and all(rows == first for rows in others)


def make_salary_records(spark, *salaries):
    return make_df(
        spark,
        "source_records",
        [
            record(record_id, payload("a", salary_from=salary))
            for record_id, salary in salaries
        ],
    )


def test_salary_changes_wait_for_complete_delivery(spark, tmp_path):
    staging = tmp_path / "staging"
    feed = tmp_path / "feed"
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    append_to_feed(
        make_salary_records(spark, (1, 100), (2, 200)).repartitionByRange(
            2, "record_id"
        ),
        str(staging),
    )
    append_to_feed(make_salary_records(spark, (3, 100)), str(feed))
    for file in sorted(staging.glob("part-*"), reverse=True):
        assert monitors.SALARY_CHANGES_TABLE not in tables.current().tables
        shutil.copy(file, feed)
        monitors.report_pay_changes(
            read_feed_stream(spark, str(feed)), tables
        ).awaitTermination()
    events = (
        tables.current()
        .read(monitors.SALARY_CHANGES_TABLE)
        .select("record_id", "mid_change")
    )
    assert sorted(events.collect()) == [(2, 100), (3, -100)]


def test_stream_resumes_after_compaction(spark, tmp_path):
    feed = str(tmp_path / "feed")
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    for record_id, salary in enumerate([100, 200, 150]):
        append_to_feed(make_salary_records(spark, (record_id, salary)), feed)
        monitors.report_pay_changes(
            read_feed_stream(spark, feed), tables
        ).awaitTermination()
        compacted = monitors.compact_tables(tables)
    assert {len(table.folders) for table in compacted.tables.values()} == {1}
    assert sorted(
        row.mid_change
        for row in compacted.read(monitors.SALARY_CHANGES_TABLE).collect()
    ) == [-50, 100]


def test_out_of_order_record_fails_salary_stream(spark, tmp_path):
    feed = str(tmp_path / "feed")
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    append_to_feed(make_salary_records(spark, (1, 100), (3, 300)), feed)
    monitors.report_pay_changes(
        read_feed_stream(spark, feed), tables
    ).awaitTermination()
    append_to_feed(make_salary_records(spark, (2, 200)), feed)
    with pytest.raises(Exception, match="record 2 has arrived out of order"):
        monitors.report_pay_changes(
            read_feed_stream(spark, feed), tables
        ).awaitTermination()
    assert tables.current().read(monitors.SALARY_CHANGES_TABLE).count() == 1


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    for file_id, modified_at in enumerate([at("2026-07-01"), at("2020-01-01")]):
        file = {
            "file_id": file_id,
            "file_name": "jobs.json",
            "source_name": "manual",
            "collected_at": modified_at,
        }
        inbox.deliver(
            make_df(
                spark, "source_files", [file | {"file_text": f"[{payload(file_id)}]"}]
            )
        )
        os.utime(f"{inbox.folder}/files/{file_id}.json", (modified_at.timestamp(),) * 2)
        loading.land_files(inbox, tables).awaitTermination()
    assert sorted(
        row["source_vacancy_id"]
        for row in rows_of(tables.current().read(loading.LANDED_RECORDS_TABLE))
    ) == ["0", "1"]


def test_file_listing_limits_task_count(spark, tmp_path, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"})
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    num_files = 100 + 4 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    file = {
        "file_name": "jobs.json",
        "source_name": "manual",
        "collected_at": at("2026-07-01"),
        "file_text": "[]",
    }
    inbox.deliver(
        make_df(
            spark,
            "source_files",
            [file | {"file_id": file_id} for file_id in range(num_files)],
        )
    )
    query = loading.land_files(inbox, tables)
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files / 2
    assert tables.current().read(loading.INTAKE_LOG_TABLE).count() == num_files


def test_receipts_are_not_broadcast(spark, tmp_path, final_plan):
    inbox = Inbox(spark, str(tmp_path))
    file = {
        "file_id": 1,
        "file_name": "jobs.json",
        "source_name": "manual",
        "collected_at": at("2026-07-01"),
    }
    inbox.deliver(make_df(spark, "source_files", [file | {"file_text": "[]"}]))
    assert "Broadcast" not in final_plan(inbox.read())


class FailOnceTables(VersionedTables):
    """Versioned tables whose first commit fails, either before or after it takes effect."""

    def __init__(self, spark, folder, takes_effect):
        super().__init__(spark, folder)
        self.takes_effect = takes_effect
        self.has_failed = False

    def commit(self, draft):
        if self.has_failed:
            return super().commit(draft)
        self.has_failed = True
        if self.takes_effect:
            super().commit(draft)
        raise OSError("lost connection")


@pytest.mark.parametrize("takes_effect", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "record_ids"),
    [
        (loading.drop_resends, loading.PASSED_RECORDS_TABLE, [1, 2]),
        (monitors.report_pay_changes, monitors.SALARY_CHANGES_TABLE, [2, 3]),
    ],
)
def test_micro_batch_applies_exactly_once_after_commit_failure(
    spark, tmp_path, job, table, record_ids, takes_effect
):
    feed = str(tmp_path / "feed")
    tables = FailOnceTables(spark, str(tmp_path / "tables"), takes_effect)

    def append_and_process(*salaries):
        make_salary_records(spark, *salaries).write.mode("append").parquet(feed)
        job(read_feed_stream(spark, feed), tables).awaitTermination()

    with pytest.raises(Exception, match="lost connection"):
        append_and_process((1, 100), (2, 200))
    append_and_process((3, 100))
    assert (
        sorted(row["record_id"] for row in rows_of(tables.current().read(table)))
        == record_ids
    )
