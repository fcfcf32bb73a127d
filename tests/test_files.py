"""Tests for reading and ingesting source files."""

import json
from operator import itemgetter

import pytest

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
    write_data_dir,
)
from vacancylake.plans.ingest import FILE_LOG, ingest_files
from vacancylake.plans.queries import (
    ingest_json_lines,
    ingest_source_files,
    restore_from_export,
)
from vacancylake.schemas import POSTING_COLUMNS, SALARY_COLUMNS, VACANCY_KEY
from vacancylake.sources import queries
from vacancylake.sources.published import PublishedTables
from vacancylake.sources.tables import StoreTables
from vacancylake.store.export import RECORDS_TABLE, export_records
from vacancylake.store.nested import nested_vacancies
from vacancylake.store.store import Store
from vacancylake.streaming.loading import INTAKE_LOG_TABLE, land_files
from vacancylake.streaming.replay import replay_files


def files_with_suffix(data_dir, suffix):
    return [
        file
        for file in read_rows(data_dir, "source_files")
        if file["file_name"].lower().endswith(suffix)
    ]


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return [str(folder / name) for name in contents]


def test_scan_json_files_matches_reference(spark, data_dir):
    expected = {}
    for file in files_with_suffix(data_dir, ".json"):
        objects = plain.json_objects(file["file_text"])
        if objects is None:
            null_fields = dict.fromkeys(
                ["key_count", "source_vacancy_id", "title", "document"]
            )
            expected[file["file_id"], 0] = (
                file | null_fields | {"record_no": 0, "layout": "refused"}
            )
        for record_no, item in enumerate(objects or [], start=1):
            layout = (
                "array"
                if isinstance(json.loads(file["file_text"]), list)
                else "envelope"
            )
            metadata = {
                "record_no": record_no,
                "layout": layout,
                "key_count": len(item),
            }
            expected[file["file_id"], record_no] = (
                plain.describe(file | {"payload": json.dumps(item)}) | metadata
            )

    result_df = queries.scan_json_files(spark, data_dir)
    assert_same_rows(result_df, expected.values(), ignore=["payload"])
    assert all(
        plain.try_parse_json(row["payload"])
        == expected[row["file_id"], row["record_no"]]["document"]
        for row in rows_of(result_df)
    )


def test_scan_csv_files_matches_reference(spark, data_dir):
    expected = (
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "column_name": name,
            "cell_text": cell,
        }
        for file in files_with_suffix(data_dir, ".csv")
        for record_no, cells in enumerate(plain.csv_objects(file["file_text"]), start=1)
        for name, cell in cells.items()
        if cell
    )
    assert_same_rows(queries.scan_csv_files(spark, data_dir), expected)


def test_each_file_loads_atomically(spark, data_dir, tmp_path):
    vacancies = plain.stored_vacancies(data_dir)
    outcomes = []
    for file in plain.deliveries(data_dir):
        records = file["records"]
        valid = sum(row["valid"] for row in records)
        status = file["problem"] or (
            "loaded" if valid == sum(row["loadable"] for row in records) else "aborted"
        )
        count_before = len(vacancies)
        vacancies = plain.loaded(vacancies, records if status == "loaded" else [])
        counts = {
            "total_records": len(records),
            "valid_records": valid,
            "invalid_records": len(records) - valid,
        }
        counts |= {
            "loaded_records": valid * (status == "loaded"),
            "new_vacancies": len(vacancies) - count_before,
        }
        outcomes.append(file | counts | {"status": status})

    assert_same_rows(ingest_source_files(spark, data_dir, str(tmp_path)), outcomes)
    tables = Store(spark, str(tmp_path)).tables()
    assert_table_integrity(tables)
    assert_same_rows(
        tables.vacancies.select(*VACANCY_KEY, *POSTING_COLUMNS, "is_active"),
        vacancies.values(),
    )


def test_all_file_formats_produce_the_same_vacancy(spark, tmp_path):
    fields = {
        "title": "Junior Data Scientist",
        "skills": "SQL; pandas",
        "salary_from": "90 000",
    }
    paths = write_files(
        tmp_path,
        {
            "array (1).json": f"[{payload('a', **fields)}]",
            "envelope 100%.JSON": f'{{"items": [{payload("b", **fields)}]}}',
            "table.csv": f"id,company,{','.join(fields)}\nc,Example Works,{','.join(fields.values())}",
            "a+b lines.jsonl": f"\n{payload('d', **fields)}\n",
            "empty.json": "",
            "empty.csv": "",
            "empty.jsonl": "",
            "latin1.csv": "id,title,company\ne,Café,C".encode("latin-1"),
            "notes.txt": "[]",
        },
    )
    store = Store(spark, str(tmp_path / "store [new]"))
    report = ingest_files(store, paths, "hh_ru")
    assert [
        (row["status"], row["loaded_records"])
        for row in rows_of(report.files.orderBy("file_id"))
    ] == [
        *[("loaded", 1)] * 4,
        ("unreadable", 0),
        ("loaded", 0),
        ("loaded", 0),
        ("unreadable", 0),
        ("unsupported_format", 0),
    ]
    stored_df = nested_vacancies(store.tables()).drop("vacancy_id", "source_vacancy_id")
    assert (stored_df.count(), stored_df.distinct().count()) == (4, 1)


def test_dry_run_reports_validation_errors_without_writing(spark, tmp_path):
    paths = write_files(
        tmp_path,
        {
            "jobs.json": f'[{payload("a")}, {{"id": "b", "company": "C"}}, {{"company": "C"}}]'
        },
    )
    report = ingest_files(Store(spark, str(tmp_path / "store")), paths, dry_run=True)
    (file,) = rows_of(report.files)
    assert [
        file[f"{kind}_records"] for kind in ("total", "valid", "invalid", "loaded")
    ] == [3, 1, 2, 0]
    assert sorted(row["message"] for row in rows_of(report.set_aside)) == [
        "b: Missing required field: title",
        "row_3: Missing required field: source_vacancy_id, Missing required field: title",
    ]
    assert not (tmp_path / "store").exists()


def test_unknown_source_and_missing_file_raise_errors(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="unknown source"):
        ingest_files(store, [], "elsewhere")
    with pytest.raises(FileNotFoundError):
        ingest_files(store, [str(tmp_path / "absent.json")])


def test_json_lines_preserve_order_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [payload("same", title=f"Version {version}") for version in range(1, 301)]
    lines[249] = "not json"
    store = Store(spark, str(tmp_path / "store"))
    report = ingest_files(
        store, write_files(tmp_path, {"feed.jsonl": "\n".join(lines)})
    )
    assert [row["title"] for row in rows_of(store.tables().vacancies)] == [
        "Version 300"
    ]
    assert [row["record_no"] for row in rows_of(report.set_aside)] == [250]


def test_bulk_files_load_one_record_per_line(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records = []
    chunks = sorted(
        read_rows(sample_dir, "bulk_files"),
        key=itemgetter("collected_at", "file_id", "piece_id"),
    )
    for file_id, file_chunks in plain.group_by(chunks, "file_id").items():
        lines = enumerate(
            "".join(chunk["piece_text"] for chunk in file_chunks).split("\n"), start=1
        )
        raw_records = (
            {"record_id": (file_id, n), "record_no": n, "payload": text}
            for n, text in lines
        )
        records += (
            plain.describe(file_chunks[0] | raw_record | {"batch_id": file_id})
            for raw_record in raw_records
        )
    accepted = [row for row in plain.filter_valid_batches(records) if row["loadable"]]
    records_by_key = plain.group_by(accepted, "key")
    expected = []
    for row in plain.summarize_vacancies(
        plain.loaded(plain.stored_vacancies(sample_dir), accepted)
    ):
        vacancy_records = records_by_key.get(
            (row["source_name"], row["source_vacancy_id"]), []
        )
        file_id, line_no = (
            vacancy_records[-1]["record_id"] if vacancy_records else (None, None)
        )
        expected.append(
            row
            | {
                "file_id": file_id,
                "line_no": line_no,
                "record_count": len(vacancy_records),
            }
        )
    assert_same_rows(ingest_json_lines(spark, sample_dir), expected)


def test_long_cyrillic_names_are_preserved_without_affecting_other_files(
    spark, tmp_path
):
    long_name = "Вакансии ~/ " * 25
    cases = [
        (f"{long_name}.JSON", "hh_ru"),
        ("a.json", long_name),
        (f"{long_name}.csv", long_name),
        ("b.csv", "manual"),
    ]
    texts = {"n": f"[{payload('a')}]", "v": "id,title,company\nb,T,C"}
    files = [
        {
            "file_id": n,
            "file_name": name,
            "source_name": source,
            "collected_at": at("2026-07-01 00:00:00.000001"),
        }
        | {"file_text": texts[name[-1].lower()]}
        for n, (name, source) in enumerate(cases)
    ]
    folder = write_data_dir(tmp_path, source_files=files)
    store = Store(spark, str(tmp_path / "store"))
    assert sorted(
        row.file_id for row in queries.scan_json_files(spark, folder).collect()
    ) == [0, 1]
    assert {row.file_id for row in queries.scan_csv_files(spark, folder).collect()} == {
        2,
        3,
    }

    ingest_source_files(spark, folder, store.folder)
    log_df = (
        store.current().read(FILE_LOG).orderBy("file_id").select("file_name", "status")
    )
    assert log_df.collect() == [
        (name, "unknown_source" if source == long_name else "loaded")
        for name, source in cases
    ]

    replay_files(
        make_df(spark, "source_files", files),
        lambda input_dir: land_files(input_dir, store),
        deliveries=1,
    )
    assert_same_rows(
        store.current()
        .read(INTAKE_LOG_TABLE)
        .select("file_name", "source_name", "collected_at"),
        files,
    )


def test_restore_reapplies_load_rules_to_exported_records(spark, sample_dir):
    skill_names = {
        row["skill_slug"]: row["skill_name"] for row in read_rows(sample_dir, "skills")
    }
    expected = []
    for row in rows_of(nested_vacancies(StoreTables.in_folder(spark, sample_dir))):
        fields = {name: row[name] for name in (*VACANCY_KEY, *POSTING_COLUMNS)} | (
            row["salary"] or {}
        )
        fields["skills"] = [
            skill_names[link["skill_slug"]]
            for link in row["skill_list"]
            if link["is_required"]
        ]
        parsed = plain.describe(
            record(
                1, json.dumps(fields, default=str), 1, "2026-10-01", row["source_name"]
            )
        )
        required = sorted(plain.match_skills(*map(plain.clean, fields["skills"])))
        matched_skills = {
            *required,
            *plain.match_skills(parsed["title"], parsed["description_text"]),
        }
        links = {
            "required_skills": ",".join(required),
            "optional_skills": ",".join(sorted(matched_skills - set(required))),
            "lost_links": sum(
                link["skill_slug"] not in matched_skills for link in row["skill_list"]
            ),
        }
        expected.append(
            parsed
            | (parsed["salary"] or dict.fromkeys(SALARY_COLUMNS))
            | links
            | {"is_active": True}
        )
    assert_same_rows(restore_from_export(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_export_overwrites_previous_export_and_round_trips(
    spark, sample_dir, awkward_dir, tmp_path
):
    original = StoreTables.in_folder(spark, sample_dir)
    output = PublishedTables(spark, str(tmp_path / "export"))
    export_records(StoreTables.in_folder(spark, awkward_dir), output)
    export_records(original, output)
    assert (
        spark.read.text(output.folder, recursiveFileLookup=True).count()
        == original.vacancies.count()
    )

    store = Store(spark, str(tmp_path / "store"))
    exported_folder = f"{output.folder}/{RECORDS_TABLE}/source_name=hh_ru"
    report = ingest_files(
        store, [exported_folder], "hh_ru", collected_at=at("2027-01-01")
    )
    assert [row.status for row in report.files.collect()] == ["loaded"]
    assert report.set_aside.isEmpty()

    columns = [
        *VACANCY_KEY,
        "country",
        "vacancy_url",
        "published_at",
        "employment_type",
        "salary.salary_mid",
        "salary.gross_type",
    ]
    exported_df = nested_vacancies(original).where("source_name = 'hh_ru'")
    assert_same_rows(
        nested_vacancies(store.tables()).select(*columns), exported_df.select(*columns)
    )
