"""Partitions a corpus into a given number of shards, minimizing the size of the largest.

Rows form atomic groups, and each shard is a contiguous range of groups. A binary search finds the
smallest capacity at which greedy packing fits in the available shards.

The groups and their cumulative sizes stay in a table. The search sees only a sample of the group
start offsets. It assumes that it can cut anywhere between two non-adjacent sampled groups, so it
never overestimates the capacity. The sample is then refined around the cut points that rely on
this assumption, until none does and the capacity is exact. Each pass narrows a gap by a factor
of about 250.
"""

from bisect import bisect_left, bisect_right, insort
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from vacancylake.llm.corpus import count_up_to, unused_column_name, row_digest
from vacancylake.operators import Materializer
from vacancylake.operators.sequences import (
    with_range_segments,
    running_sum,
    with_running_aggregates,
)
from vacancylake.sources.scratch import ScratchSpace, materialize


class _GroupOffset(NamedTuple):
    """A group's start position: `number` is its zero-based index and `offset` is the total size of earlier groups."""

    number: int
    offset: int
    group: object


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    lanes: int = 4096,
    samples_per_cut: int = 1024,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a consecutive zero-based row number within the shard.

    Rows with the same `group` key (numeric or string) share a shard, and shards are ordered by that key,
    nulls first. A null or negative `size` counts as 0. Duplicate rows are preserved. A shard is empty
    only if there are fewer groups than shards: when an oversized group leaves shards unused, the largest
    of the others are split in half. Empty input gives empty output. The two new columns overwrite
    existing columns of the same name; all others pass through.

    Within a shard, rows have a deterministic pseudo-random order. They are numbered in `lanes` separate
    hash buckets, so no task sorts a whole shard or a whole group. Each search pass collects about
    `samples_per_cut` group offsets per cut point, regardless of corpus size.
    """
    if num_shards < 1 or samples_per_cut < 8:
        raise ValueError("at least one shard and eight samples per cut are needed")
    digest = row_digest(df)
    lane = pmod(digest, lit(lanes))
    size = greatest(size.cast("bigint"), lit(0))
    with ScratchSpace(df.sparkSession) as scratch:
        row_sizes = scratch.keep(
            df.select(group.alias("group"), size.alias("size"), lane.alias("lane"))
        )
        boundary_groups = _find_boundary_groups(
            _compute_group_offsets(row_sizes, scratch.keep), num_shards, samples_per_cut
        )
        boundaries = lit(boundary_groups).cast(
            f"array<{dict(row_sizes.dtypes)['group']}>"
        )
        buckets = row_sizes.groupBy(
            count_up_to(boundaries, col("group")).alias("shard"), "lane"
        ).count()
        slot_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy("lane")
        ) - col("count")
        buckets = materialize(
            buckets.select(
                struct("shard", "lane").alias("run"), slot_offset.alias("before")
            ),
            "shard-runs",
        )

    bucket_col = unused_column_name(df, "run")
    first_slot_col = unused_column_name(df, "first_slot")
    bucketed = df.withColumn(
        bucket_col,
        struct(count_up_to(boundaries, group).alias("shard"), lane.alias("lane")),
    )
    row_number = F.row_number().over(Window.partitionBy(bucket_col).orderBy(digest))
    return (
        bucketed.join(
            buckets.toDF(bucket_col, first_slot_col).hint("shuffle_hash"), bucket_col
        )
        .withColumns(
            {
                "shard": col(bucket_col)["shard"],
                "slot": col(first_slot_col) + row_number - 1,
            }
        )
        .drop(bucket_col, first_slot_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_group_offsets(
    row_sizes: DataFrame, materializer: Materializer
) -> DataFrame:
    groups = with_range_segments(
        row_sizes.groupBy("group").agg(F.sum("size").alias("size")),
        ["group"],
        materializer,
    )
    return materializer(
        with_running_aggregates(
            groups,
            [],
            ["group"],
            number=running_sum(lit(1)),
            offset=running_sum(col("size")),
        )
    )


def _find_boundary_groups(
    group_offsets: DataFrame, num_shards: int, samples_per_cut: int
) -> list[object]:
    """Return the first group key of every shard except the first."""
    num_groups, total_size = group_offsets.agg(
        count("*"), zeroifnull(F.sum("size"))
    ).first()
    collected = {num_groups: _GroupOffset(num_groups, total_size, None)}
    pending_ranges = {
        range(0, num_groups + 1, max(1, num_groups // (samples_per_cut * num_shards)))
    }
    while pending_ranges:
        collected |= {
            sample.number: sample
            for sample in _collect_group_offsets(group_offsets, pending_ranges)
        }
        samples = [collected[number] for number in sorted(collected)]
        cuts = _find_balanced_cuts(samples, num_shards)
        pending_ranges = {
            _sample_group_numbers(samples[i], samples[i + 1], samples_per_cut)
            for i in cuts
            if not _spans_single_group(samples, i)
        }
    return [samples[i].group for i in _add_remaining_cuts(samples, cuts, num_shards)]


def _collect_group_offsets(
    group_offsets: DataFrame, ranges: set[range]
) -> list[_GroupOffset]:
    sequences = [
        sequence(*(lit(n).cast("bigint") for n in (r.start, r[-1], r.step)))
        for r in ranges
    ]
    group_numbers = group_offsets.sparkSession.range(1).select(
        explode(concat(*sequences)).alias("number")
    )
    matched = group_offsets.join(broadcast(group_numbers), "number", "left_semi")
    return [
        _GroupOffset(*row) for row in matched.select(*_GroupOffset._fields).collect()
    ]


def _sample_group_numbers(
    left: _GroupOffset, right: _GroupOffset, num_samples: int
) -> range:
    """Return evenly spaced group numbers covering a gap, plus a margin on each side because the cut may still move."""
    stride = max(1, 4 * (right.number - left.number) // num_samples)
    midpoint = (left.number + right.number) // 2
    radius = num_samples // 2 * stride
    return range(midpoint - radius, midpoint + radius + 1, stride)


def _spans_single_group(samples: list[_GroupOffset], index: int) -> bool:
    return samples[index + 1].number == samples[index].number + 1


def _find_balanced_cuts(samples: list[_GroupOffset], num_shards: int) -> list[int]:
    capacities = range(samples[-1].offset + 1)
    min_capacity = bisect_left(
        capacities,
        True,
        key=lambda size: _find_greedy_cuts(samples, size, num_shards) is not None,
    )
    return _find_greedy_cuts(samples, min_capacity, num_shards)


def _find_greedy_cuts(
    samples: list[_GroupOffset], capacity: int, num_shards: int
) -> list[int] | None:
    """Pack shards greedily and return the sample index at or before each cut, or None if the groups do not fit."""
    cuts, shard_start = [], 0
    while (limit := shard_start + capacity) < samples[-1].offset:
        index = bisect_right(samples, limit, key=lambda sample: sample.offset) - 1
        shard_end = (
            samples[index].offset if _spans_single_group(samples, index) else limit
        )
        if shard_end <= shard_start or len(cuts) == num_shards - 1:
            return None
        cuts.append(index)
        shard_start = shard_end
    return cuts


def _add_remaining_cuts(
    samples: list[_GroupOffset], cuts: list[int], num_shards: int
) -> list[int]:
    bounds = [0, *cuts, len(samples) - 1]
    while len(bounds) <= num_shards and (
        splittable := [(low, high) for low, high in pairwise(bounds) if high - low > 1]
    ):
        low, high = max(
            splittable,
            key=lambda span: samples[span[1]].offset - samples[span[0]].offset,
        )
        midpoint = (samples[low].offset + samples[high].offset) // 2
        insort(
            bounds,
            min(range(low + 1, high), key=lambda i: abs(samples[i].offset - midpoint)),
        )
    return bounds[1:-1]
