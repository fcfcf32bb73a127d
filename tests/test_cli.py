"""End-to-end CLI tests, from store initialization to reporting."""

import json

import pytest

from tests.tables import at, payload, read_rows
from vacancylake.cli import main
from vacancylake.quality.constraints import ConstraintViolationError


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a CLI command on a per-test store and returns its parsed JSON output."""

    def run_command(name, *arguments):
        main([name, str(tmp_path / "store"), *map(str, arguments)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_ingest_to_report_end_to_end(run, tmp_path):
    jobs_path = tmp_path / "jobs.json"
    jobs_path.write_text(
        f'[{payload(1, title="Junior Data Analyst", skills=["SQL"])}, {{"id": 2, "title": "T"}}]'
    )

    assert [row["row_count"] for row in run("init")] == [0] * 6
    assert [
        (row["status"], row["loaded_records"])
        for row in run("ingest", jobs_path, "--dry-run")
    ] == [("loadable", 0)]
    (rejected_record,) = run(
        "ingest", jobs_path, "--source", "hh_ru", "--show-set-aside"
    )
    assert rejected_record["message"] == "2: Missing required field: company_name"

    (top_skill,) = run(
        "report",
        "top-skills",
        "--role",
        "data_analyst",
        "--level",
        "intern",
        "--level",
        "junior",
    )
    assert (top_skill["skill_name"], top_skill["vacancy_share"]) == ("SQL", 1.0)
    assert run("report", "entry-level")[0]["median_salary_mid"] is None
    assert run("report", "trends", "--skill", "python") == []
    assert run(
        "sql", "SELECT sum(total_vacancies) AS open FROM junior_roles_overview"
    ) == [{"open": 1}]
    assert len(run("publish", tmp_path / "marts")) == 4

    (exported,) = run("export", tmp_path / "export")
    (reloaded,) = run("ingest", exported["folder"], "--source", exported["source_name"])
    assert (reloaded["loaded_records"], reloaded["new_vacancies"]) == (1, 0)
    (detail_row,) = run("drill-down", "data_analyst", "sql", "--level", "junior")
    assert (detail_row["source_vacancy_id"], detail_row["has_skill"]) == ("1", True)
    assert run("close", "2999-01-01") == [{"outcome": "closed", "count": 1}]
    assert [row["row_count"] for row in run("compact")] == [1, 1, 1, 0, 1, 1]
    assert [row["title"] for row in run("search", '{"skills": ["SQL"]}')] == [
        "Junior Data Analyst"
    ]
    assert sum("/recent_vacancies/" in row["folder"] for row in run("unused")) == 3


def test_maintenance_commands_update_copied_store(run, awkward_dir):
    def get_vacancy_count(table_counts):
        return next(
            row["row_count"] for row in table_counts if row["table_name"] == "vacancies"
        )

    stored_rows = read_rows(awkward_dir, "vacancies")
    purgeable_count = sum(
        not row["is_active"] and row["collected_at"] < at("2026-01-01")
        for row in stored_rows
    )
    with pytest.raises(ConstraintViolationError, match="vacancy_url"):
        run("init", "--copy-from", awkward_dir)
    assert get_vacancy_count(
        run("init", "--copy-from", awkward_dir, "--unchecked")
    ) == len(stored_rows)
    assert (
        get_vacancy_count(run("seed", f"{awkward_dir}/staged_vacancies.parquet"))
        == len(stored_rows) + 3
    )
    assert (
        purgeable_count
        and get_vacancy_count(run("purge", "2026-01-01"))
        == len(stored_rows) + 3 - purgeable_count
    )

    feed_path = f"{awkward_dir}/source_records.parquet"
    dry_run_counts = [row["would_load"] for row in run("load", feed_path, "--dry-run")]
    assert [row["loaded_records"] for row in run("load", feed_path)] == dry_run_counts
    assert run("load", feed_path) == []
    roles = run("reclassify", f"{awkward_dir}/taxonomy_rules.parquet")
    assert any(
        row["role_code"] == "risk_modeler" and row["vacancy_count"] for row in roles
    )
    assert (
        run("fold", "--role", "risk_modeler", "data_analyst")[0]["row_count"]
        == len(roles) - 1
    )
    assert {row["status"] for row in run("report", "readiness")} == {"success"}
