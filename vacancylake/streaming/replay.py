"""Backfill helpers that replay an archived table through a stream as several deliveries, in arrival order.

The stream is started for each delivery and stops after it, so every delivery but the first
resumes from the checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from vacancylake.sources.inbox import (
    FILES_PER_INCREMENT,
    Inbox,
    append_to_feed,
    read_feed_stream,
)
from vacancylake.sources.scratch import new_scratch_path
from vacancylake.sources.tables import spread


@dataclass(frozen=True)
class ReplayRate:
    """Replay settings: the number of `deliveries` to split a table into, and the `max_files` per micro-batch."""

    deliveries: int = 3
    max_files: int | None = FILES_PER_INCREMENT


DEFAULT_REPLAY_RATE = ReplayRate()


def replay_records(
    records: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    pace: ReplayRate = DEFAULT_REPLAY_RATE,
) -> None:
    """Replay a `source_records` table through `start_query`, which starts a streaming query on the given source."""
    feed_dir = new_scratch_path(records.sparkSession, "feed")
    for delivery in split_by_arrival(records, "record_id", pace.deliveries):
        append_to_feed(spread(delivery), feed_dir)
        start_query(
            read_feed_stream(records.sparkSession, feed_dir, pace.max_files)
        ).awaitTermination()


def replay_files(
    files: DataFrame, start_query: Callable[[Inbox], StreamingQuery], deliveries: int
) -> None:
    """Write the files of a `source_files` table to an inbox, running `start_query` on it after each delivery."""
    inbox = Inbox(files.sparkSession, new_scratch_path(files.sparkSession, "inbox"))
    for delivery in split_by_arrival(files, "file_id", deliveries):
        inbox.deliver(delivery)
        start_query(inbox).awaitTermination()


def split_by_arrival(
    table: DataFrame, sequence_column: str, num_splits: int
) -> list[DataFrame]:
    """Split `table` into consecutive ranges of `sequence_column` with roughly equal row counts."""
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    boundaries = sorted(
        set(
            (
                table.select(
                    percentile_approx(sequence_column, quantiles, 100)
                ).first()[0]
                or []
            )[:-1]
        )
    )
    position = col(sequence_column)
    lower_filters = [lit(True), *(position > boundary for boundary in boundaries)]
    upper_filters = [*(position <= boundary for boundary in boundaries), lit(True)]
    return [
        table.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
