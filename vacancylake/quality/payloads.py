"""Key profiling and containment search for raw JSON payloads."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from vacancylake.functions.documents import (
    allow_repeated_keys,
    as_map,
    json_contains,
    json_type,
    parse_object,
)
from vacancylake.marts.population import get_all_vacancies
from vacancylake.schemas import VACANCY_KEY
from vacancylake.sources.tables import StoreTables, spread
from vacancylake.vocabulary import FIELD_ALIASES


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """Profile top-level keys by source and value type: count, first and last seen, and whether the loader reads them."""
    allow_repeated_keys(records.sparkSession)
    key_value_pairs = explode(as_map(parse_object(col("payload")))).alias(
        "key_name", "value"
    )
    return (
        records.select("source_name", "collected_at", key_value_pairs)
        .groupBy("source_name", "key_name", json_type(col("value")).alias("value_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
        .withColumn(
            "recognized",
            col("key_name").isin(
                [key for keys in FIELD_ALIASES.values() for key in keys]
            ),
        )
    )


def search(tables: StoreTables, pattern: dict[str, Any]) -> DataFrame:
    """Return the stored vacancies whose raw payload contains `pattern`; see `json_contains`."""
    return (
        get_parsed_payloads(tables)
        .filter(json_contains(col("payload"), pattern))
        .join(get_all_vacancies(tables), "vacancy_id")
        .select("vacancy_id", *VACANCY_KEY, "title", "parser_version")
    )


def get_parsed_payloads(tables: StoreTables) -> DataFrame:
    """Return each raw row's `vacancy_id`, `parser_version` and variant `payload` (null if not a JSON object).

    Compaction stores the parsed payloads, so only those loaded since the last compaction are parsed here.
    """
    raw_rows = tables.with_derived("raw_source_metadata")
    allow_repeated_keys(raw_rows.sparkSession)
    if "payload" in raw_rows.columns:
        payload = coalesce("payload", parse_object(col("unparsed_payload")))
    else:
        raw_rows = spread(
            raw_rows.select("vacancy_id", "source_payload", "parser_version")
        )
        payload = parse_object(col("source_payload"))
    return raw_rows.select("vacancy_id", "parser_version", payload.alias("payload"))
