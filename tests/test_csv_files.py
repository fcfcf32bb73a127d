"""Tests for split-parallel CSV reading, using Python's CSV reader on the full text as the reference."""

import csv
import json
import random

from pyspark.sql.functions import current_timestamp

from tests import awkward, plain
from vacancylake.sources import csv_files
from vacancylake.sources.files import read_files
from vacancylake.sources.json_lines import with_split_metadata


def read(spark, folder):
    """Map each file name to its read error, if any, or to its records keyed by record number."""
    results = {}
    for row in read_files(
        spark, {str(folder): "manual"}, current_timestamp()
    ).collect():
        file_result = results.setdefault(
            row.file_name.rpartition("/")[2], row.problem or {}
        )
        if row.record_no is not None:
            assert row.record_no not in file_result
            file_result[row.record_no] = json.loads(row.payload)
    return results


def parse_numbered_rows(text):
    return dict(enumerate(plain.csv_objects(text), start=1))


def test_multiline_csv_is_read_in_parallel(spark, tmp_path, configure, like_a_cluster):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rng = random.Random(1)
    tokens = ["слово", " ", ",", '"', "\n", "\r\n", "\n\n", "id,text"]
    with open(tmp_path / "large.csv", "w", encoding="utf-8", newline="") as file:
        rows = [
            (n, "".join(rng.choices(tokens, k=2000 if n == 700 else 12)))
            for n in range(1500)
        ]
        csv.writer(file).writerows([("id", "text"), *rows])

    assert (
        with_split_metadata(spark.read.text(str(tmp_path)))
        .select("split")
        .distinct()
        .count()
        > 30
    )
    assert read(spark, tmp_path) == {
        "large.csv": {n + 1: {"id": str(n), "text": text} for n, text in rows}
    }


def test_parses_stray_quotes_blank_lines_and_short_rows_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(2)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = [
        "h,g,f\n" * (n % 2) + "".join(rng.choices(tokens, k=100)) + "z"
        for n in range(30)
    ]
    texts += [text for name, _, text in awkward.FILES if name.lower().endswith(".csv")]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert read(spark, tmp_path) == {
        f"{i}.csv": parse_numbered_rows(text) for i, text in enumerate(texts)
    }


def test_corrupt_file_is_fully_rejected_without_affecting_other_files(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 1000)
    body = b"1,Analyst\n" * 300
    # Synthetic corrupt files: one has invalid UTF-8, the other an unclosed quote.
    corrupt_files = {
        "latin1.csv": b"id,title\n" + body + b"2,Caf\xe9\n",
        "open.csv": b'id,title\n0,"' + body,
    }
    for name, content in (corrupt_files | {"marked.csv": b"\xef\xbb\xbfid\n1"}).items():
        (tmp_path / name).write_bytes(content)
    assert read(spark, tmp_path) == dict.fromkeys(corrupt_files, "unreadable") | {
        "marked.csv": {1: {"id": "1"}}
    }


def test_record_numbers_are_consecutive_across_part_files(spark, tmp_path):
    spark.range(1, 10, 1, 3).write.csv(str(tmp_path / "table"), header=True)
    assert read(spark, tmp_path / "table") == {
        "table": {n: {"id": str(n)} for n in range(1, 10)}
    }
