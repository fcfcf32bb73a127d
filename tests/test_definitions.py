"""Tests that each vacancy query with a SQL definition returns the same result as that SQL."""

import inspect
from importlib import import_module
from pathlib import Path

import pytest

import vacancylake
from tests.tables import assert_same_rows, run_queries_concurrently, run_sql
from vacancylake.definitions import sql_definition


def find_defined_queries():
    for path in sorted(Path(vacancylake.__file__).parent.glob("*/sql/*.sql")):
        if path.parents[1].name == "llm":
            continue
        queries = import_module(f"vacancylake.{path.parents[1].name}.queries")
        if inspect.isfunction(query := getattr(queries, path.stem, None)):
            yield path.stem, query


DEFINED_QUERIES = dict(find_defined_queries())


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, DEFINED_QUERIES)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, data_dir, results, name):
    expected = run_sql(data_dir, sql_definition(name))
    result_df = spark.createDataFrame(results[name].result())
    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected.to_pylist())
