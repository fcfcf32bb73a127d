"""Test helpers for building small tables and data directories, and for comparing results."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylake.schemas import SCHEMAS, STORE_SCHEMAS
from vacancylake.sources.tables import StoreTables


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_TIMESTAMP = at("2025-01-01")


def role(id, code, name=None, group="data"):
    name = name or code.replace("_", " ").title()
    return {
        "id": id,
        "role_code": code,
        "role_name": name,
        "role_group": group,
        "created_at": DEFAULT_TIMESTAMP,
    }


def skill(id, slug, name=None, **values):
    names = {"skill_slug": slug, "skill_name": name or slug}
    return (
        {"id": id, "is_active": True, "created_at": DEFAULT_TIMESTAMP} | names | values
    )


def make_posting(**values):
    return {
        "source_name": "manual",
        "title": "Data Analyst",
        "company_name": "Example Works",
        "country": "Russia",
        "seniority_level": "junior",
        "employment_type": "unknown",
        "work_format": "unknown",
        "collected_at": at("2026-03-20"),
    } | values


def vacancy(id, **values):
    store_fields = {
        "id": id,
        "source_vacancy_id": str(id),
        "role_id": 1,
        "is_active": True,
    }
    return (
        make_posting()
        | store_fields
        | {"created_at": DEFAULT_TIMESTAMP, "updated_at": DEFAULT_TIMESTAMP}
        | values
    )


def pay(low, high, **values):
    bounds = {"salary_from": low, "salary_to": high}
    defaults = {"currency_code": "RUB", "gross_type": "gross", "salary_period": "month"}
    return (
        {
            name: None if bound is None else Decimal(str(bound))
            for name, bound in bounds.items()
        }
        | defaults
        | values
    )


def salary(vacancy_id, low, high=None, **values):
    return {"vacancy_id": vacancy_id, "created_at": DEFAULT_TIMESTAMP} | pay(
        low, high, **values
    )


def link(vacancy_id, skill_id, is_required=True):
    values = {
        "is_required": is_required,
        "match_source": "description",
        "created_at": DEFAULT_TIMESTAMP,
    }
    return {"vacancy_id": vacancy_id, "skill_id": skill_id} | values


def make_raw_row(vacancy_id, payload, **values):
    metadata = {
        "source_name": "manual",
        "parser_version": "v1",
        "collected_at": DEFAULT_TIMESTAMP,
        "created_at": DEFAULT_TIMESTAMP,
    }
    return (
        {
            "id": vacancy_id + 1000,
            "vacancy_id": vacancy_id,
            "source_payload": json.dumps(payload),
        }
        | metadata
        | values
    )


def payload(id, **fields):
    """Build the JSON payload of a valid record."""
    return json.dumps(
        {"id": id, "title": "Data Analyst", "company": "Example Works"} | fields,
        ensure_ascii=False,
    )


def record(
    record_id, payload_text, batch_id=1, collected_at="2026-07-01", source_name="manual"
):
    identifiers = {"record_id": record_id, "batch_id": batch_id, "record_no": record_id}
    return identifiers | {
        "source_name": source_name,
        "collected_at": at(collected_at),
        "payload": payload_text,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def store_tables(spark, **tables):
    """Build in-memory store tables; omitted tables are empty."""
    return StoreTables(lambda name: make_df(spark, name, tables.get(name, [])))


def write_data_dir(data_dir, **tables):
    """Write every table to `data_dir` as Parquet; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_queries_concurrently(spark, data_dir, queries):
    """Return a future of each query's Arrow result. On small data, running jobs serially leaves most cores idle."""

    def run(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {name: pool.submit(run, query) for name, query in queries.items()}


def rows_of(df: DataFrame):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, ignore=()):
    """Assert that the rows are equal as multisets on the columns of `actual`, comparing floats with a tolerance."""
    columns = [name for name in actual.columns if name not in ignore]
    actual_rows = rows_of(actual)
    expected = rows_of(expected) if isinstance(expected, DataFrame) else list(expected)
    float_columns = [
        name for name, dtype in actual.dtypes if dtype == "double" and name in columns
    ]

    def exact_key(row):
        return repr(
            [
                _normalize_value(row[name])
                for name in columns
                if name not in float_columns
            ]
        )

    def sort_key(row):
        return exact_key(row), [row[name] or 0 for name in float_columns]

    actual_counts = Counter(map(exact_key, actual_rows))
    expected_counts = Counter(map(exact_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        for name in float_columns:
            assert _is_close(
                actual_row[name], expected_row[name]
            ), f"{name}: {actual_row} against {expected_row[name]}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, Decimal):
        return f"{value + 0:.2f}"
    return value


def _is_close(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)


def assert_table_integrity(tables):
    """Assert that the six store tables match their schemas and satisfy unique and foreign key constraints."""
    rows = {name: rows_of(tables[name]) for name in STORE_SCHEMAS}
    for name, schema in STORE_SCHEMAS.items():
        assert (
            tables[name].schema.simpleString()
            == StructType.fromDDL(schema).simpleString()
        )
        assert all(row["created_at"] for row in rows[name])

    def select_values(table, *columns):
        return [tuple(row[column] for column in columns) for row in rows[table]]

    unique_keys = [
        ("job_roles", "role_code"),
        ("skills", "skill_slug"),
        ("vacancies", "source_name", "source_vacancy_id"),
    ]
    unique_keys += [
        (name, "id")
        for name in ("job_roles", "skills", "vacancies", "raw_source_metadata")
    ]
    unique_keys += [
        ("salary_info", "vacancy_id"),
        ("raw_source_metadata", "vacancy_id"),
        ("vacancy_skills", "vacancy_id", "skill_id"),
    ]
    for key in unique_keys:
        assert len(
            {value for value in select_values(*key) if None not in value}
        ) == len(rows[key[0]]), key
    foreign_keys = {
        ("vacancies", "role_id"): "job_roles",
        ("vacancy_skills", "skill_id"): "skills",
    }
    foreign_keys |= {
        (name, "vacancy_id"): "vacancies"
        for name in ("salary_info", "vacancy_skills", "raw_source_metadata")
    }
    for column, parent_table in foreign_keys.items():
        assert set(select_values(*column)) <= set(
            select_values(parent_table, "id")
        ), column
