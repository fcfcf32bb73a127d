"""Restores arrival order for order-sensitive streams.

Spark divides a feed into micro-batches by file timestamp, which can split a delivery anywhere. Rows are
therefore buffered until all records of their delivery, and of every earlier one, have arrived. A record
with a null `delivery` waits only for the earlier deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vacancylake.operators import Materializer
from vacancylake.sources.versioned import Append, Change, Replace, Snapshot

_OPEN_DELIVERIES_TABLE = "open_deliveries"
_BUFFERED_ROWS_TABLE = "held_rows"
_LAST_RELEASED = "last_released"


class OutOfOrderError(RuntimeError):
    """Raised when a record arrives after one with a higher `record_id` has been applied."""


def release_in_order(
    incoming: DataFrame, snapshot: Snapshot, materialize: Materializer
) -> tuple[DataFrame | None, dict[str, Change]]:
    """Return the rows ready for processing (None if all stay buffered) and the changes to the buffer state.

    `incoming` is a materialized table with one row per record of a micro-batch, including its `record_id`
    and `delivery`. Raises `OutOfOrderError` to prevent a late record from producing incorrect results.
    """
    record_id = col("record_id")
    incoming_counts = (
        incoming.filter(col("delivery").isNotNull()).groupBy("delivery").count()
    )
    total_counts = (
        incoming_counts.union(
            snapshot.read_or_empty(_OPEN_DELIVERIES_TABLE, incoming_counts)
        )
        .groupBy("delivery")
        .agg(F.sum("count").alias("count"))
    )
    open_deliveries = materialize(
        total_counts.filter(col("count") < col("delivery.size"))
    )
    high_water_mark = snapshot.read_or_empty(_LAST_RELEASED, incoming.select(record_id))
    min_incoming_id, last_released_id, first_blocked_id = incoming.select(
        F.min(record_id),
        high_water_mark.select(F.max(record_id)).scalar(),
        open_deliveries.select(F.min("delivery.first_record_id")).scalar(),
    ).first()
    if (
        None not in (min_incoming_id, last_released_id)
        and min_incoming_id <= last_released_id
    ):
        raise OutOfOrderError(
            f"record {min_incoming_id} has arrived out of order, after record {last_released_id}"
        )

    pending = incoming.unionByName(
        snapshot.read_or_empty(_BUFFERED_ROWS_TABLE, incoming)
    )
    is_ready = lit(True) if first_blocked_id is None else record_id < first_blocked_id
    ready = pending.filter(is_ready)
    if first_blocked_id is not None and ready.isEmpty():
        return None, {
            _OPEN_DELIVERIES_TABLE: Replace(open_deliveries),
            _BUFFERED_ROWS_TABLE: Append(incoming),
        }
    new_high_water_mark = high_water_mark.union(ready.select(record_id)).select(
        F.max(record_id).alias("record_id")
    )
    return ready, {
        _OPEN_DELIVERIES_TABLE: Replace(open_deliveries),
        _BUFFERED_ROWS_TABLE: Replace(pending.filter(~is_ready)),
        _LAST_RELEASED: Replace(new_high_water_mark),
    }
