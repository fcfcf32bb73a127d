"""Running aggregates and ranks over groups of any size.

An ordered window sorts a whole group in one task. This module first range-partitions the rows into
balanced, consecutive *segments*. Windows then run within each segment, and only one summary row
per segment is needed to carry results forward.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, zeroifnull

from vacancylake.operators import Materializer


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results over two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of `value`, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, null for an empty window. Pass a struct with the sort keys first to get the latest row."""
    return RunningAggregate(value, F.max, greatest)


def with_range_segments(
    df: DataFrame, order_by: Sequence[Column | str], materialize: Materializer
) -> DataFrame:
    """Add a `segment` id that is non-decreasing along `order_by`. Put the group keys first in `order_by`.

    Range boundaries are sampled and may differ between runs, so `materialize` must write the result.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("segment", spark_partition_id())
    )


def with_running_aggregates(
    segmented_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add each running aggregate over the preceding rows of the group, excluding the current row."""
    segment_keys = [*keys, "segment"]
    preceding_rows = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_segments = (
        Window.partitionBy(*keys)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        segmented_df.groupBy(*segment_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_segments)
                for name, agg in aggregates.items()
            }
        )
    )
    return segmented_df.join(prefix_aggregates, segment_keys).withColumns(
        {
            name: agg.combine(col(name), agg.aggregate(agg.value).over(preceding_rows))
            for name, agg in aggregates.items()
        }
    )


def with_rank(
    df: DataFrame,
    rank_column: str,
    order_by: Sequence[Column | str],
    materialize: Materializer,
) -> DataFrame:
    """Add a 1-based global row number to a DataFrame of any size. `order_by` must have no ties."""
    counted_df = with_running_aggregates(
        with_range_segments(df, order_by, materialize),
        [],
        order_by,
        **{rank_column: running_sum(lit(1))}
    )
    return counted_df.select(*df.columns, (col(rank_column) + 1).alias(rank_column))
