"""Parses the text of delivered JSON and CSV files into records, each a JSON object.

Spark's built-in readers are unsuitable: they require one schema for all files, treat CSV headers as
case-insensitive, lose record positions, and cannot reject one file and continue with the rest. Here a single
task parses each file, and the records are then repartitioned. See `sources.csv_files` and
`sources.json_lines` for splittable readers that handle files of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    forall,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from vacancylake.functions.columns import with_pushdown_barrier, let
from vacancylake.functions.documents import (
    allow_repeated_keys,
    as_json,
    starts_with_bracket,
    parse_elements,
    parse_members,
)
from vacancylake.vocabulary import KNOWN_SOURCES

# A cell is an optional quoted part, possibly unclosed in a truncated file, followed by any text up
# to a comma or line end. Possessive quantifiers prevent a stack overflow on long cells.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def has_suffix(suffix: str) -> Column:
    """Return whether the lowercased `file_name` has the extension `suffix`."""
    return lower("file_name").endswith(f".{suffix}")


def parse_json_records(text: Column) -> Column:
    """Extract the objects from a JSON array or an envelope's `items` array. Return null for any other input."""
    envelope_items = parse_members(text, ["items"], "array<variant>")["items"]
    items = when(starts_with_bracket(text, "["), parse_elements(text)).otherwise(
        envelope_items
    )
    return let(
        transform(items, as_json),
        lambda payloads: when(
            forall(payloads, lambda payload: payload.startswith("{")), payloads
        ),
    )


def csv_records(text: Column) -> Column:
    """Parse each non-empty data row into a JSON object of strings, keyed by the header.

    Missing trailing cells become null, and cells beyond the header are ignored. For duplicate
    column names, the last column is used.
    """

    def parse_rows(lines: Column, columns: Column) -> Column:
        data_lines = array_remove(F.slice(lines, 2, size(lines)), "")
        return transform(data_lines, lambda line: csv_record_to_json(columns, line))

    return let(
        regexp_extract_all(text, lit(_LINE), 1),
        lambda lines: let(
            parse_csv_header(lines[0]), lambda columns: parse_rows(lines, columns)
        ),
    )


def parse_csv_header(header: Column) -> Column:
    """Parse a header into a map from each column name to the 0-based index of its last occurrence."""
    return let(_split_cells(header), _last_positions)


def csv_record_to_json(columns: Column, record: Column) -> Column:
    """Convert one CSV record to a JSON object, using its file's column map from `parse_csv_header`."""
    return let(
        _split_cells(record),
        lambda cells: to_json(
            transform_values(columns, lambda _, index: get(cells, index))
        ),
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a CSV record ends inside a quoted cell."""
    return line.rlike(rf'^(?:{_CELL},)*+"{_INSIDE_QUOTES}\z')


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse records from files given as `file_id`, `file_name`, `source_name`, `collected_at` and `text`.

    Each file is one batch. A file with no records gets a placeholder row with a null `record_no`.
    If the file failed, `problem` holds the reason: unknown_source, unsupported_format or unreadable.
    """
    allow_repeated_keys(files.sparkSession)
    is_known_source = col("source_name").isin(*KNOWN_SOURCES)
    text = col("text")
    payloads = when(has_suffix("json"), parse_json_records(text)).when(
        has_suffix("csv"), csv_records(text)
    )
    failure_reason = (
        when(~is_known_source, "unknown_source")
        .when(~(has_suffix("json") | has_suffix("csv")), "unsupported_format")
        .when(col("payloads").isNull(), "unreadable")
    )
    parsed = files.withColumn(
        "payloads", with_pushdown_barrier(when(is_known_source, payloads))
    ).withColumn("problem", failure_reason)
    # Repartition to balance the expensive downstream steps, whether the input is one huge file or thousands of tiny ones.
    return to_feed_records(explode_payloads(parsed)).repartition("record_id")


def explode_payloads(files: DataFrame) -> DataFrame:
    """Explode `payloads` into `payload` and `record_no`. A null or empty array yields one row with both null."""
    exploded = files.select(
        "*", posexplode_outer("payloads").alias("position", "payload")
    )
    return exploded.withColumn("record_no", (col("position") + 1).cast("bigint")).drop(
        "text", "payloads", "position"
    )


def to_feed_records(records: DataFrame) -> DataFrame:
    """Project file records to the feed schema. Their load order is by file, then by position within the file."""
    return records.select(
        struct("file_id", "record_no").alias("record_id"),
        col("file_id").alias("batch_id"),
        "record_no",
        "source_name",
        "collected_at",
        "payload",
        "file_name",
        "problem",
    )


def _split_cells(line: Column) -> Column:
    """Split a line into cells and unquote them. An empty line yields an empty array."""
    comma_prefixed = when(line != "", concat(lit(","), line)).otherwise(line)
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_CELL})"), 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    pattern = f'(?s)^"({_INSIDE_QUOTES})"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def _last_positions(header: Column) -> Column:
    names = array_distinct(header)
    positions = transform(
        names, lambda name: size(header) - array_position(reverse(header), name)
    )
    return map_from_arrays(names, positions.cast("array<int>"))
