"""Tests for published marts, their incremental refresh, and the dashboard tables."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.tables import (
    assert_same_rows,
    link,
    payload,
    role,
    rows_of,
    skill,
    vacancy,
    write_data_dir,
)
from vacancylake import marts
from vacancylake.plans.load import load
from vacancylake.reports import queries as reports
from vacancylake.reports.slices import Selection
from vacancylake.sources.filesystem import FileSystemPath
from vacancylake.sources.published import PublishedTables
from vacancylake.sources.tables import read_table
from vacancylake.sources.versioned import Append, Replace


def count_rows_directly(spark, folder):
    """Return row counts for tables `a` and `b` and the whole folder, reading the Parquet files without the library."""
    total_count = spark.read.parquet(str(folder), recursiveFileLookup=True).count()
    return [
        *(
            len(pq.read_table(list(folder.glob(f"{name}/**/*.parquet"))))
            for name in "ab"
        ),
        total_count,
    ]


def test_external_readers_see_only_committed_rows(spark, tmp_path):
    output = PublishedTables(spark, str(tmp_path))
    output.publish({"a": spark.range(250), "b": spark.range(1)})
    uncommitted = output.prepare(output.current(), {"a": Replace(spark.range(7))})
    assert (uncommitted.read("a").count(), count_rows_directly(spark, tmp_path)) == (
        7,
        [250, 1, 251],
    )

    PublishedTables(spark, str(tmp_path)).publish({"a": spark.range(30)})
    assert count_rows_directly(spark, tmp_path) == [30, 1, 31]
    with pytest.raises(ValueError, match="replaced whole"):
        output.prepare(output.current(), {"a": Append(spark.range(1))})


@pytest.mark.parametrize("moves_done", range(4))
def test_commit_interrupted_between_renames_recovers_without_duplicates(
    spark, tmp_path, moves_done
):
    output = PublishedTables(spark, str(tmp_path))
    move_to = FileSystemPath.move_to
    call_counter = count()
    output.publish({"a": spark.range(100), "b": spark.range(200)})

    def move_or_fail(path, target):
        if next(call_counter) == moves_done:
            raise OSError("stopped")
        move_to(path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemPath, "move_to", move_or_fail)
        output.publish({"a": spark.range(1), "b": spark.range(2)})
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == [300, 200, 201, 1][moves_done]
    )
    assert [output.current().read(name).count() for name in "ab"] == [1, 2]
    output.bring_in(output.current())
    assert count_rows_directly(spark, tmp_path) == [1, 2, 3]


def test_selection_applies_to_all_dashboard_tables(spark, sample_dir, tmp_path):
    selection = Selection("data_analyst", ["junior"], ["sql", "python"], "2026-03")
    (summary,) = rows_of(
        reports.dashboard_snapshot(spark, sample_dir, selection, str(tmp_path))
    )
    snapshot = PublishedTables(spark, str(tmp_path)).current()
    tables = {name: rows_of(snapshot.read(name)) for name in snapshot.tables}

    assert tables.keys() == {"top_skills", "trend", "premium", "entry_level"}
    for rows in tables.values():
        assert {(row["role_code"], row["seniority_level"]) for row in rows} == {
            ("data_analyst", "junior")
        }
    trend = [
        row | {"share_pct": 100 * row["vacancy_share"]}
        for row in plain.demand(plain.stored_vacancies(sample_dir), monthly=True)
        if (row["role_code"], row["seniority_level"]) == ("data_analyst", "junior")
        and row["month_start"] == date(2026, 3, 1)
        and row["skill_slug"] in selection.skill_slugs
    ]
    assert trend
    assert_same_rows(snapshot.read("trend"), trend, ignore=["role_name", "skill_name"])
    assert (summary["selected_skills"], summary["top_rows"], summary["trend_rows"]) == (
        "sql,python",
        15,
        len(trend),
    )

    (premium,) = tables["premium"]
    premium_ratio = (
        premium["salary_premium_abs"] / premium["median_salary_without_skill"]
    )
    assert (premium["skill_slug"], premium["salary_premium_abs"]) == (
        "sql",
        summary["max_premium"],
    )
    assert premium["premium_pct"] == pytest.approx(100 * premium_ratio, abs=0.005)


def test_empty_dashboard_reports_only_role_count(spark, awkward_dir):
    summary_df = reports.dashboard_snapshot(
        spark, awkward_dir, Selection("unused_role")
    )
    assert summary_df.collect() == [(4, 0, 0, None, None, 0, None)]


def test_role_skill_matrix_is_written_pivoted_by_role(spark, awkward_dir, tmp_path):
    cells = rows_of(
        reports.role_skill_matrix(spark, awkward_dir, output_dir=str(tmp_path))
    )
    pivoted_rows = rows_of(
        PublishedTables(spark, str(tmp_path)).current().read("role_skill_matrix")
    )
    rows_by_key = {
        (row["seniority_level"], row["skill_slug"]): row for row in pivoted_rows
    }
    assert len(cells) == 3 * len(pivoted_rows)
    for cell in cells:
        assert (
            rows_by_key[cell["seniority_level"], cell["skill_slug"]][
                f"pct_{cell['role_code']}"
            ]
            == cell["share_pct"]
        )


def test_pivot_handles_special_characters_in_role_codes(spark, tmp_path):
    rows = {
        "skills": [skill(1, "sql")],
        "vacancies": [vacancy(1)],
        "vacancy_skills": [link(1, 1)],
    }
    (cell,) = rows_of(
        reports.role_skill_matrix(
            spark, write_data_dir(tmp_path, job_roles=[role(1, "a.b `c`")], **rows)
        )
    )
    assert (cell["role_code"], cell["share_pct"]) == ("a.b `c`", 100)
