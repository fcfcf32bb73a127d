"""Expose the store to SQL users as permanent views in the session catalog.

Only the `store_state` view references the underlying data: it unions all six tables and tags each row with its
table name. The six tables and five marts are static views on top of it, and the optimizer prunes the union branches
they do not need. A commit alters only that view, and Spark resolves a view once per statement.
Each statement therefore reads one consistent snapshot throughout, even if a write is in progress or fails midway.

The views share the catalog's lifetime: they persist with a metastore, and otherwise last until the application exits.
"""

import uuid
from functools import cache, partial
from pathlib import Path
from string import Template

from pyspark.sql.types import StructType

from vacancylake.marts import MARTS
from vacancylake.marts.pay import SALARY_BAND_BITS
from vacancylake.schemas import STORE_SCHEMAS
from vacancylake.store.layout import FILES_DATABASE, catalog_name, to_sql_literal
from vacancylake.store.state import StoreState

STATE_VIEW_NAME = "store_state"

_VIEWS_DIR = Path(__file__).parent / "views"


def define_views(state: StoreState, database: str) -> None:
    """Point the views in `database` at `state`, creating the database and any missing views as needed."""
    spark, database = state.spark, _quote_identifier(database)
    for name in (database, FILES_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    existing_views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {database}").collect()
        if not row.isTemporary
    }
    # Avoid CREATE OR REPLACE, which would briefly drop the view.
    ddl_command = "ALTER" if STATE_VIEW_NAME in existing_views else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {database}.{STATE_VIEW_NAME} AS {_build_state_view_sql(state)}"
    )
    for name in STORE_SCHEMAS.keys() - existing_views:
        spark.sql(
            f"CREATE VIEW {database}.{name} AS {_build_table_view_sql(name, database)}"
        )
    for name in MARTS.keys() - existing_views:
        spark.sql(
            f"CREATE VIEW {database}.{name} AS {_build_mart_view_sql(name, database)}"
        )


def generate_database_name() -> str:
    """Generate a unique database name for a store created for a single job."""
    return f"market_{uuid.uuid4().hex}"


def _build_state_view_sql(state: StoreState) -> str:
    """Build a union of all six tables with `table_name` and one struct per table, null except for the row's source."""
    get_relation = cache(partial(_register_plain_table, state))

    def build_branch_sql(name: str) -> str:
        structs = (
            f"{'struct(*)' if table == name else 'NULL'} AS {table}"
            for table in STORE_SCHEMAS
        )
        return f"SELECT '{name}' AS table_name, {', '.join(structs)} FROM ({state.current_rows(name, get_relation)})"

    return " UNION ALL ".join(map(build_branch_sql, STORE_SCHEMAS))


def _register_plain_table(state: StoreState, name: str) -> str:
    """Register the table's directories in `state` as partitions of an external table shared by all states.

    Return a subquery that reads only those partitions.
    """
    spark = state.spark
    table_path = f"{state.folder}/{name}"
    table = catalog_name(table_path)
    schema_ddl = StructType.fromJson(state.tables[name].schema).toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, folder string) USING parquet PARTITIONED BY (folder)"
        f" LOCATION {to_sql_literal(table_path)}"
    )
    locations = {
        to_sql_literal(path.rpartition("/")[2]): to_sql_literal(path)
        for path in state.paths(name)
    }
    if not locations:
        return f"(SELECT * FROM {table} WHERE false)"
    partition_clauses = (
        f"PARTITION (folder = {folder}) LOCATION {path}"
        for folder, path in locations.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}")
    return f"(SELECT * FROM {table} WHERE folder IN ({', '.join(locations)}))"


def _build_table_view_sql(name: str, database: str) -> str:
    columns = (
        f"{name}.{column}" for column in StructType.fromDDL(STORE_SCHEMAS[name]).names
    )
    return f"SELECT {', '.join(columns)} FROM {database}.{STATE_VIEW_NAME} WHERE table_name = '{name}'"


def _build_mart_view_sql(name: str, database: str) -> str:
    """Render the `views/<name>.sql` template, replacing `${facts}` with the CTEs from `views/facts.sql`."""

    def text(template_name: str, **values: object) -> str:
        return Template(
            (_VIEWS_DIR / f"{template_name}.sql").read_text(encoding="utf-8")
        ).substitute(values)

    facts_sql = text("facts", state=f"{database}.{STATE_VIEW_NAME}")
    return text(
        name,
        facts=facts_sql,
        cohort_demand=text("cohort_demand"),
        band_bits=SALARY_BAND_BITS,
    )


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
