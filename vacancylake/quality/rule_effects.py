"""Reports on the silent effects of the load rules: applied defaults, overwritten values and classification drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from vacancylake.functions.documents import digest
from vacancylake.functions.numbers import midpoint, parse_amount, share
from vacancylake.functions.terms import concat_lower
from vacancylake.functions.text import clean_texts
from vacancylake.marts.population import get_all_vacancies, with_role_names
from vacancylake.operators.groups import get_last_per_group
from vacancylake.records import attributes
from vacancylake.records.fields import cleaned_field
from vacancylake.records.normalize import normalize
from vacancylake.records.validation import validate
from vacancylake.schemas import LOAD_ORDER, POSTING_COLUMNS, VACANCY_KEY
from vacancylake.sources.tables import StoreTables
from vacancylake.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from vacancylake.vocabulary import CODED_FIELDS

_COMPARED_VACANCY_COLUMNS = [
    "role_code",
    *(name for name in POSTING_COLUMNS if name != "collected_at"),
]
_COMPARED_SALARY_COLUMNS = ["salary_mid", "currency_code"]


def find_unparsed_values(records: DataFrame) -> DataFrame:
    """Return the values in valid records that no rule could parse, with the fallback value in `stored_as`.

    These values pass every check, but a salary in an unknown currency is treated as roubles in the medians.
    """
    parsed_fields = {
        name: (attributes.recognized(name), default)
        for name, (_, default) in CODED_FIELDS.items()
    }
    parsed_fields |= {
        name: (parse_amount(cleaned_field(name)), None)
        for name in ("salary_from", "salary_to")
    }
    parsed_fields["published_at"] = attributes.published_at(), None
    field_checks = [
        struct(
            lit(name).alias("field_name"),
            when(parsed_value.isNull(), cleaned_field(name)).alias("sent_value"),
            lit(default).cast("string").alias("stored_as"),
        )
        for name, (parsed_value, default) in parsed_fields.items()
    ]
    return (
        validate(records, parsed_fields)
        .filter("is_valid")
        .select("source_name", "collected_at", inline(array(field_checks)))
        .filter(col("sent_value").isNotNull())
        .groupBy("source_name", "field_name", "sent_value", "stored_as")
        .agg(count("*").alias("record_count"), F.max("collected_at").alias("last_seen"))
    )


def count_overwrites(
    tables: StoreTables, records: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count the stored values that the latest loadable records would change, clear or fill, per source and column.

    A reload overwrites the entire vacancy, so a field's value is lost if the source stops sending it. Values
    are hashed at scan time to avoid shuffling text.
    """
    columns = _COMPARED_VACANCY_COLUMNS + _COMPARED_SALARY_COLUMNS
    incoming = (
        normalize(records, taxonomy)
        .filter("is_loadable")
        .select("*", "salary.*")
        .select(*VACANCY_KEY, *LOAD_ORDER, _column_digests(columns).alias("new"))
    )
    stored = (
        with_role_names(get_all_vacancies(tables), tables)
        .select(
            "vacancy_id",
            *VACANCY_KEY,
            _column_digests(_COMPARED_VACANCY_COLUMNS).alias("old")
        )
        .join(
            tables.salary_info.withColumn("salary_mid", midpoint()),
            "vacancy_id",
            "left",
        )
        .select(
            *VACANCY_KEY,
            concat("old", _column_digests(_COMPARED_SALARY_COLUMNS)).alias("old")
        )
    )
    old, new = col("old"), col("new")
    return (
        get_last_per_group(incoming, VACANCY_KEY, LOAD_ORDER)
        .join(stored, VACANCY_KEY)
        .select(
            "source_name",
            inline(arrays_zip(lit(columns).alias("column_name"), old, new)),
        )
        .groupBy("source_name", "column_name")
        .agg(
            count("*").alias("reloaded"),
            count_if(old != new).alias("changed"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
        )
    )


def compare_title_classifications(
    tables: StoreTables, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compare stored roles and seniority levels with the classifications derived from titles alone.

    Mismatches indicate values set by older rules, hints or manual edits.
    """
    title_counts = tables.vacancies.groupBy(
        "title", "role_id", "seniority_level"
    ).count()
    rule_values = {
        "role_code": attributes.role_code(taxonomy),
        "seniority_level": attributes.seniority_level(taxonomy),
    }
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("stored_value"),
            rule_value.alias("rule_value"),
        )
        for name, rule_value in rule_values.items()
    ]
    stored_total = F.sum("vacancy_count").over(
        Window.partitionBy("column_name", "stored_value")
    )
    return (
        with_role_names(title_counts, tables)
        .withColumn("role_text", concat_lower(clean_texts(array("title"))))
        .withColumn("level_text", col("role_text"))
        .select("count", inline(array(comparisons)))
        .groupBy("column_name", "stored_value", "rule_value")
        .agg(F.sum("count").alias("vacancy_count"))
        .withColumn("share_of_stored", share("vacancy_count", stored_total))
    )


def _column_digests(columns: list[str]) -> Column:
    """Return an array with the digest of each column's value, preserving nulls."""
    return array(*(when(col(name).isNotNull(), digest(name)) for name in columns))
