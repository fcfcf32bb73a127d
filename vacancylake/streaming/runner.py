"""Writes a stream to versioned tables with exactly-once semantics.

After a failure, Spark replays the last micro-batch. The batch ID is committed together with the
batch's changes, so a replay can be detected and skipped.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.versioned import Change, Snapshot, VersionedTables

# Takes a micro-batch, the current snapshot and scratch space, and returns the table changes to commit.
MicroBatchStep = Callable[[DataFrame, Snapshot, ScratchSpace], Mapping[str, Change]]


def start(
    stream: DataFrame,
    tables: VersionedTables,
    name: str,
    process_micro_batch: MicroBatchStep,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream `name`, storing its checkpoint alongside its output tables.

    The query polls for new input every `trigger_interval`, such as "5 minutes". Without an interval,
    it processes all available input and stops.
    """

    def commit_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        snapshot = tables.current()
        # A new checkpoint gets a new query ID and restarts its batch IDs from 0.
        progress_key = f"{name}:{tables.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= snapshot.notes.get(progress_key, -1):
            # Stateful operators must still process the replayed micro-batch to rebuild their state.
            micro_batch.write.format("noop").mode("append").save()
            return
        with ScratchSpace(tables.spark) as scratch:
            tables.commit(
                tables.prepare(
                    snapshot,
                    process_micro_batch(micro_batch, snapshot, scratch),
                    {progress_key: batch_id},
                )
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_micro_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{tables.folder}/_checkpoints/{name}"
    ).start()
