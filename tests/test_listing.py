"""Tests for source file discovery and file ID assignment."""

import pytest

from vacancylake.sources.listing import list_deliveries


def listed(spark, sources):
    rows = (
        list_deliveries(spark, {str(path): source for path, source in sources.items()})
        .orderBy("file_id")
        .collect()
    )
    assert [row.file_id for row in rows] == list(range(1, len(rows) + 1))
    return [(row.file_name.rpartition("/")[2], row.source_name) for row in rows]


@pytest.mark.parametrize(
    ("pattern", "names"), [("", "ab"), ("a.json", "a"), ("*.json", "ab"), ("*", "abc")]
)
def test_path_expands_to_non_hidden_files(spark, tmp_path, pattern, names):
    (tmp_path / "more").mkdir()
    for name in ("b.json", "a.json", "_draft.json", ".hidden.json", "more/c.json"):
        (tmp_path / name).touch()
    assert listed(spark, {tmp_path / pattern: "manual"}) == [
        (f"{name}.json", "manual") for name in names
    ]


def test_listing_preserves_input_order_and_deduplicates(spark, tmp_path):
    spark.range(0, 4, 1, 2).write.json(str(tmp_path / "export"))
    for name in ("a+b 100%.csv", "m.JSONL", "z.json"):
        (tmp_path / name).touch()
    sources = {
        tmp_path / "z.json": "hh_ru",
        f"file://{tmp_path}/export/": "superjob",
        tmp_path / "m*": "habr_career",
    }
    assert listed(spark, sources | {f"{tmp_path}/export/..": "manual"}) == [
        ("z.json", "hh_ru"),
        ("export", "superjob"),
        ("m.JSONL", "habr_career"),
        ("a+b 100%.csv", "manual"),
    ]


def test_large_listing_assigns_ids_without_per_file_py4j_calls(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    names = [f"{i}.json" for i in range(10_000)]
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs),
    )
    files_df = list_deliveries(spark, {str(tmp_path): "manual"})
    assert len(calls) < len(names) / 2
    assert [
        row.file_name.rpartition("/")[2]
        for row in files_df.orderBy("file_id").collect()
    ] == sorted(names)
