"""Jobs that initialize, seed, read and purge a store.

Tables in the data directory are never modified. Jobs that write use the store in `store_dir`,
or create one in a new scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    from_json,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from vacancylake.functions.numbers import midpoint
from vacancylake.functions.times import timestamp_or_now
from vacancylake.marts import MARTS
from vacancylake.marts.population import get_all_vacancies, with_role_and_skill_names
from vacancylake.operators.counts import count_rows_per_frame, union_all
from vacancylake.records.validation import validate
from vacancylake.schemas import MONEY, STORE_SCHEMAS, VACANCY_KEY
from vacancylake.sources.files import read_files
from vacancylake.sources.filesystem import escape_glob
from vacancylake.sources.published import open_output_tables
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import StoreTables, read_feed, read_table
from vacancylake.store import registry, staged
from vacancylake.store.catalog import generate_database_name
from vacancylake.store.closing import close_unseen
from vacancylake.store.dimensions import ROLES, SKILLS
from vacancylake.store.export import (
    RECORDS_TABLE,
    export_records,
    list_exported_sources,
)
from vacancylake.store.folding import CodeMappings, merge_codes
from vacancylake.store.lookup import look_up_stored_states
from vacancylake.store.nested import counted_vacancies, nested_vacancies
from vacancylake.store.purge import purge_closed
from vacancylake.store.store import open_working_store

PURGE_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)
UNSEEN_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)
RUN_TIME = datetime(2026, 10, 1, tzinfo=UTC)
RETIRED_CODE_MAPPINGS = CodeMappings(
    roles={"bi_developer": "data_analyst"},
    skills={
        "golang": "go",
        "olap": "bi",
        "boosting": "machine_learning",
        "deep_learning": "machine_learning",
    },
)


def initialize_store(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register a new store in the catalog, load it and rerun setup; return each object's row count before and after."""
    database = database or generate_database_name()

    def count_catalog_rows(count_column: str) -> DataFrame:
        objects = {
            name: spark.table(f"{database}.{name}") for name in (*STORE_SCHEMAS, *MARTS)
        }
        return count_rows_per_frame(objects, "object_name", count_column)

    store = open_working_store(spark, None).expose(database)
    initial_counts = materialize(count_catalog_rows("rows_when_new"), "new-store")
    store.fill(
        StoreTables.in_folder(spark, data_dir), checked=[ROLES.table, SKILLS.table]
    )
    store.create().expose(database)
    object_type = when(col("object_name").isin(*MARTS), "view").otherwise("table")
    return initial_counts.join(count_catalog_rows("row_count"), "object_name").select(
        "object_name", object_type.alias("object_type"), "rows_when_new", "row_count"
    )


def insert_staged_if_absent(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Seed the store from the staged entries without overwriting existing rows; return all its vacancies."""
    store = open_working_store(spark, data_dir, store_dir)
    existing = store.tables().vacancies.select(
        col("id").alias("vacancy_id"), lit(True).alias("was_stored")
    )
    seeded = staged.insert_if_absent(
        store, read_table(spark, data_dir, "staged_vacancies")
    ).as_tables()
    return (
        counted_vacancies(seeded)
        .join(existing, "vacancy_id", "left")
        .select(
            *VACANCY_KEY,
            col("was_stored").isNull().alias("inserted"),
            "title",
            "role_code",
            "is_active",
            "salary.salary_from",
            "salary.salary_to",
            "link_count",
            "required_count",
            col("parser_version").isNotNull().alias("has_raw"),
        )
    )


def flatten_staged_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each vacancy's latest valid staged entry into six new tables, then join them back by ID."""
    entries = staged.get_latest_valid_entries(
        read_table(spark, data_dir, "staged_vacancies")
    )
    tables = staged.insert_if_absent(
        open_working_store(spark, None), entries
    ).as_tables()
    vacancy_skills = get_all_vacancies(tables).join(
        tables.vacancy_skills.hint("merge"), "vacancy_id"
    )
    return (
        with_role_and_skill_names(vacancy_skills, tables)
        .join(
            tables.salary_info.select("vacancy_id", midpoint().alias("salary_mid")),
            "vacancy_id",
            "left",
        )
        .join(
            tables.raw_source_metadata.select("vacancy_id", "parser_version"),
            "vacancy_id",
            "left",
        )
        .select(
            *VACANCY_KEY,
            "skill_slug",
            "vacancy_id",
            "role_id",
            "skill_id",
            "role_code",
            "title",
            "is_required",
            "match_source",
            "salary_mid",
            "parser_version",
        )
    )


def assemble_nested_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vacancy as one nested record with its role, salary, skills and lineage."""
    return nested_vacancies(StoreTables.in_folder(spark, data_dir)).select(
        "vacancy_id",
        *VACANCY_KEY,
        "title",
        "role_code",
        "role_name",
        "seniority_level",
        "is_active",
        "salary",
        "skill_list",
        "parser_version",
    )


def export_vacancy_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored vacancies as JSON records and return them as read back from the files."""
    exported = export_records(
        StoreTables.in_folder(spark, data_dir),
        open_output_tables(spark, output_dir, "export"),
    )
    return exported.read(RECORDS_TABLE).select(
        *VACANCY_KEY,
        "title",
        "company_name",
        "city",
        "country",
        "description_text",
        "vacancy_url",
        "published_at",
        "salary_from",
        "salary_to",
        "currency_code",
        "salary_period",
        array_join("skills", ";").alias("listed_skills"),
    )


def export_vacancies_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored vacancies as CSV and read them back by input split with the file loader."""
    output = open_output_tables(spark, output_dir, "export")
    exported = export_records(
        StoreTables.in_folder(spark, data_dir), output, file_format="csv"
    )
    sources = {
        escape_glob(folder): source
        for folder, source in list_exported_sources(exported).items()
    }
    string_columns = [
        "source_vacancy_id",
        "title",
        "company_name",
        "city",
        "description_text",
        "skills",
    ]
    column_types = {
        "published_at": "timestamp",
        "salary_from": MONEY,
        "salary_to": MONEY,
    }
    fields = from_json("payload", "map<string,string>")
    records = read_files(spark, sources, timestamp_or_now(None)).filter(
        col("record_no").isNotNull()
    )
    return records.select(
        "source_name",
        *(fields[name].alias(name) for name in string_columns),
        *(
            fields[name].try_cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ),
    )


def look_up_feed_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state, before loading, of each vacancy that has a valid record in the feed."""
    by_vacancy = (
        validate(read_feed(spark, data_dir)).filter("is_valid").groupBy(*VACANCY_KEY)
    )
    keys = by_vacancy.agg(
        count("*").alias("record_count"), F.max("collected_at").alias("last_sent_at")
    )
    return look_up_stored_states(
        StoreTables.in_folder(spark, data_dir), materialize(keys, "feed-keys")
    )


def purge_closed_vacancies(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PURGE_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Purge closed vacancies collected before `cutoff` and report the number of rows deleted from each table."""
    store = open_working_store(spark, data_dir, store_dir)
    counts_before = store.sizes().withColumnRenamed("row_count", "rows_before")
    purge_closed(store, cutoff)
    return counts_before.join(
        store.sizes().withColumnRenamed("row_count", "rows_after"), "table_name"
    ).select(
        "table_name",
        "rows_before",
        (col("rows_before") - col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def close_unseen_vacancies(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = UNSEEN_CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Close vacancies not seen in any source since `cutoff`, in a copy of the table; return each vacancy's outcome."""
    store = open_working_store(spark, data_dir, copied=["vacancies"])
    outcomes = close_unseen(store, read_feed(spark, data_dir), cutoff, run_time)
    return outcomes.join(store.current().read("vacancies"), "id").select(
        col("id").alias("vacancy_id"),
        "last_seen_at",
        "outcome",
        "is_active",
        "updated_at",
    )


def register_roles_and_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register roles and skills from the rules and from the staged entries, each in its own copy of the dimensions."""
    candidate_sets = {
        "rules": registry.candidates_from_rules(
            read_table(spark, data_dir, "taxonomy_rules")
        ),
        "staged": registry.candidates_from_entries(
            read_table(spark, data_dir, "staged_vacancies")
        ),
    }

    def run_registration(write_name: str) -> DataFrame:
        store = open_working_store(spark, data_dir, copied=[ROLES.table, SKILLS.table])
        registration = registry.register(store, candidate_sets[write_name])
        snapshot = store.current()
        stored = union_all(
            snapshot.read(dimension.table)
            .select(lit(dimension.kind), *dimension.labels)
            .toDF("kind", "code", "stored_name", "stored_category")
            for dimension in (ROLES, SKILLS)
        )
        return registration.codes.join(stored, ["kind", "code"], "left").select(
            lit(write_name).alias("write_name"),
            "kind",
            "code",
            array_join("broken_rules", ",").alias("broken_rules"),
            lit(registration.committed).alias("committed"),
            "stored_name",
            "stored_category",
        )

    return union_all(map(run_registration, candidate_sets))


def merge_roles_and_skills(
    spark: SparkSession, data_dir: str, mappings: CodeMappings = RETIRED_CODE_MAPPINGS
) -> DataFrame:
    """Merge role and skill codes by `mappings` in a store copy; return each vacancy's resulting role and links."""
    store = open_working_store(
        spark,
        data_dir,
        copied=[ROLES.table, SKILLS.table, "vacancies", "vacancy_skills"],
    )
    link_counts_before = store.tables().vacancy_skills.groupBy("vacancy_id").count()
    return (
        nested_vacancies(merge_codes(store, mappings).as_tables())
        .join(link_counts_before.hint("merge"), "vacancy_id", "left")
        .select(
            "vacancy_id",
            "role_code",
            transform("skill_list", lambda link: link.dropFields("skill_name")).alias(
                "skill_list"
            ),
            (zeroifnull("count") - size("skill_list")).alias("dropped_links"),
        )
    )
