"""Splittable reader for CSV files of any size, with support for multiline cells.

A task cannot tell whether its split starts inside a quoted cell. However, each line either preserves the quote state,
toggles it, or resets it to a fixed value (as a stray quote can), so the state at any line follows from the parity of
the toggles since the last reset. The first pass reduces each split to one such transition, counts its records for both
start states, and propagates the state across the splits of each file. The second pass uses each split's start state
and record offset to group lines into records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    is_valid_utf8,
    last,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from vacancylake.sources.formats import (
    parse_csv_header,
    csv_record_to_json,
    ends_inside_quotes,
)
from vacancylake.sources.json_lines import SPLIT_KEY, cumulative_split_sum
from vacancylake.sources.listing import get_delivery_name
from vacancylake.sources.scratch import materialize

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_BYTES = 64 << 20

# Columns that flag whether a line or split ends inside quotes, keyed by whether it starts inside them.
_END_STATE_COLUMNS = {False: "quoted_from_outside", True: "quoted_from_inside"}
_START_COUNT_COLUMNS = {False: "starts_from_outside", True: "starts_from_inside"}


class CsvFiles:
    """Parses CSV lines from `with_split_metadata` into records, using the rules of `formats.csv_records`.

    End of file is treated as a line terminator, and a byte order mark is dropped. Each file has its own header,
    and records are numbered consecutively across the files of a delivery.
    """

    def __init__(self, lines: DataFrame):
        line = col("line")
        has_quote = line.contains('"')
        self._lines = lines.withColumns(
            {
                _END_STATE_COLUMNS[False]: has_quote & ends_inside_quotes(line),
                _END_STATE_COLUMNS[True]: ~has_quote
                | ends_inside_quotes(concat(lit('"'), line)),
                "is_empty": line.isin("", "\r"),
                "is_text": is_valid_utf8("line"),
                "bytes": octet_length("line") + 1,
            }
        )
        self._splits = materialize(
            _propagate_split_states(_summarize_splits(self._lines)), "csv-splits"
        )

    def unreadable(self) -> DataFrame:
        """Return the `file_name` of each delivery with invalid UTF-8 or a record well over `MAX_RECORD_BYTES`."""
        return self._splits.filter(~col("is_readable")).select("file_name").distinct()

    def records(self, listing: DataFrame) -> DataFrame:
        """Return `record_no` and `payload` for each record in the readable deliveries, joined to `listing`."""
        splits = self._splits.filter("is_readable")
        lines = self._lines.join(
            splits.select(*SPLIT_KEY, "begins_quoted", "started"), SPLIT_KEY
        )
        is_quoted = _begins_quoted(_split_window(), col("begins_quoted"))
        position = col("started") + count_if("is_start").over(_split_window()) - 1
        sorted_lines = sort_array(collect_list(struct("split", "serial", "line")))[
            "line"
        ]
        text = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
        raw_records = (
            lines.withColumn("is_quoted", is_quoted)
            .withColumn("is_start", _is_record_start(col("is_quoted")))
            .withColumn("position", position)
            .filter(col("is_start") | col("is_quoted"))
            .groupBy("path", "position")
            .agg(F.min("split").alias("split"), text.alias("text"))
        )
        # Replicate the header to each split, so that a large file does not skew the join onto a single key.
        headers = raw_records.filter(col("position") == 0).select(
            "path", parse_csv_header(col("text")).alias("columns")
        )
        split_metadata = (
            splits.select(*SPLIT_KEY, "file_name", "shift")
            .join(headers, "path")
            .join(listing, "file_name")
        )
        record_no = col("position") + col("shift")
        payload = csv_record_to_json(col("columns"), col("text"))
        data_rows = raw_records.filter(col("position") > 0).join(
            split_metadata, SPLIT_KEY
        )
        return data_rows.select(
            *listing.columns, record_no.alias("record_no"), payload.alias("payload")
        )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's final quote state and number of record starts, for both possible start states."""
    aggregations = [bool_and("is_text").alias("is_text"), F.sum("bytes").alias("bytes")]
    for start_state in (False, True):
        is_quoted_col = f"is_quoted_if_{start_state}"
        lines = lines.withColumn(
            is_quoted_col, _begins_quoted(_split_window(), lit(start_state))
        )
        lines = lines.withColumn(
            _START_COUNT_COLUMNS[start_state], _is_record_start(col(is_quoted_col))
        )
        ends_quoted = when(col(is_quoted_col), col(_END_STATE_COLUMNS[True])).otherwise(
            col(_END_STATE_COLUMNS[False])
        )
        aggregations.append(
            max_by(ends_quoted, "serial").alias(_END_STATE_COLUMNS[start_state])
        )
        aggregations.append(
            count_if(_START_COUNT_COLUMNS[start_state]).alias(
                _START_COUNT_COLUMNS[start_state]
            )
        )
    return lines.groupBy(*SPLIT_KEY).agg(*aggregations)


def _propagate_split_states(summaries: DataFrame) -> DataFrame:
    """Resolve each split's start state (`begins_quoted`) and record offset in its file, header included (`started`).

    `shift` is the number of records in the preceding files of the same delivery.
    """
    file_window = Window.partitionBy("path").orderBy("split")
    start_count = col("starts")
    continuation_bytes = when(
        col("begins_quoted") & (start_count == 0), col("bytes")
    ).otherwise(0)
    is_valid = col("is_text") & (
        F.sum(continuation_bytes).over(Window.partitionBy("path", "started"))
        <= MAX_RECORD_BYTES
    )
    record_count = start_count - (col("split") == 0).cast("int")
    return (
        summaries.withColumn("file_name", get_delivery_name("path"))
        .withColumn("begins_quoted", _begins_quoted(file_window, lit(False)))
        .withColumn(
            "starts",
            when(col("begins_quoted"), col(_START_COUNT_COLUMNS[True])).otherwise(
                col(_START_COUNT_COLUMNS[False])
            ),
        )
        .withColumn("started", F.sum(start_count).over(file_window) - start_count)
        .withColumns(
            {
                "shift": cumulative_split_sum(record_count)
                - (col("started") + start_count - 1),
                "is_sound": is_valid,
            }
        )
        .withColumn(
            "is_readable", bool_and("is_sound").over(Window.partitionBy("file_name"))
        )
        .select(
            *SPLIT_KEY, "file_name", "begins_quoted", "started", "shift", "is_readable"
        )
    )


def _begins_quoted(window: WindowSpec, initial_state: Column) -> Column:
    """Return whether each line or split in `window` starts inside quotes, given the state of the first one."""
    end_from_outside, end_from_inside = (
        col(_END_STATE_COLUMNS[start_state]).cast("int")
        for start_state in (False, True)
    )
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = count_if(end_from_outside > end_from_inside).over(preceding_rows)
    # From the most recent reset, derive the initial state that would give the same result through toggles alone.
    implied_state = last(
        when(end_from_outside == end_from_inside, end_from_inside + toggle_count),
        ignorenulls=True,
    ).over(preceding_rows)
    return (coalesce(implied_state, initial_state.cast("int")) + toggle_count) % 2 == 1


def _is_record_start(is_quoted: Column) -> Column:
    """Return whether a line starts a record. An empty line only counts if it is the header."""
    is_first_line = (col("split") == 0) & (row_number().over(_split_window()) == 1)
    return ~is_quoted & (~col("is_empty") | is_first_line)


def _split_window() -> WindowSpec:
    return Window.partitionBy(*SPLIT_KEY).orderBy("serial")
