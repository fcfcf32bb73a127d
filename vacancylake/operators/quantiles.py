"""Exact quantiles of integers, without holding a group's values in one task.

Spark's `percentile` keeps every distinct value of a group in one buffer. This module instead builds
a histogram partitioned by value and rolls it up into fixed-width buckets called *bands*.
The band totals identify which band contains a target rank, and only that band is sorted.
A task never sees more than a group's band totals or one band's distinct values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright, when, zeroifnull

from vacancylake.functions.columns import all_of, any_of

# Maps a group's size to its target rank ranges (inclusive, 1-based).
RankSelector = Callable[[Column], list[tuple[Column, Column]]]


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Return each value's frequency per group as (keys, `value`, `weight`), dropping rows with null keys."""
    non_null_keys_df = df.filter(all_of(col(key).isNotNull() for key in keys))
    total_weight = count("*") if weight is None else F.sum(weight)
    return non_null_keys_df.groupBy(*keys, value.alias("value")).agg(
        total_weight.alias("weight")
    )


def with_band(histogram: DataFrame, band_bits: int) -> DataFrame:
    """Assign each value to a `band` of width 2 ** `band_bits`. Null values get zero weight.

    The histogram is read twice, and Spark reuses it only if no filter is pushed down into either
    branch. Nulls are therefore not filtered out, and `value` and `band` are made non-nullable so
    that joins on them do not infer a not-null filter.
    """
    value = zeroifnull("value")
    weight = when(col("value").isNull(), 0).otherwise(col("weight"))
    return histogram.withColumns(
        {"value": value, "weight": weight, "band": shiftright(value, band_bits)}
    )


def sum_band_weights(banded_histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `weight` per group and band."""
    return banded_histogram.groupBy(*keys, "band").agg(F.sum("weight").alias("weight"))


def make_rank_selector(quantiles: Sequence[float]) -> RankSelector:
    """Return a selector for the one or two ranks that each quantile is interpolated from."""
    return lambda group_size: [
        (floor(_fractional_rank(group_size, q)), ceil(_fractional_rank(group_size, q)))
        for q in quantiles
    ]


def locate_bands(
    bands: DataFrame, keys: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Filter (keys, `band`, `weight`) rows to the bands that contain a target rank.

    Adds `size`, the total weight of the group, and `below`, the cumulative weight of the lower bands.
    """
    window = Window.partitionBy(*keys).orderBy("band")
    cumulative_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked_bands = bands.withColumns(
        {"below": cumulative_weight - col("weight"), "size": group_size}
    )
    return ranked_bands.filter(_contains_target_rank(rank_selector)).select(
        *keys, "band", "below", "size"
    )


def locate_values(
    values: DataFrame, keys: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Return the values at the target ranks, given `locate_bands` output joined to its (`value`, `weight`) rows.

    Updates `below` to the cumulative weight of all smaller values in the group.
    """
    window = Window.partitionBy(*keys, "band").orderBy("value")
    cumulative_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return values.withColumn(
        "below", col("below") + cumulative_weight - col("weight")
    ).filter(_contains_target_rank(rank_selector))


def interpolate_quantile(quantile: float, condition: Column | None = None) -> Column:
    """Build an aggregate that interpolates a quantile from `locate_values` rows, optionally filtered by `condition`."""
    rank = _fractional_rank(col("size"), quantile)
    upper_weight = rank - floor(rank)
    interpolation_weight = when(
        _overlaps_rank_range(floor(rank), floor(rank)), 1 - upper_weight
    ).otherwise(0) + when(
        _overlaps_rank_range(ceil(rank), ceil(rank)), upper_weight
    ).otherwise(
        0
    )
    weighted_value = col("value") * interpolation_weight
    return F.sum(
        weighted_value if condition is None else when(condition, weighted_value)
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    band_bits: int,
) -> DataFrame:
    """Return one row per group of (keys, `value`, `weight`), with a linearly interpolated column per quantile.

    Null values are ignored, and all-null groups are omitted. Keys must not be null. A good
    `band_bits` is half the bit width of the value range.
    """
    rank_selector = make_rank_selector(list(quantiles.values()))
    banded_histogram = with_band(histogram, band_bits)
    target_bands = locate_bands(
        sum_band_weights(banded_histogram, keys), keys, rank_selector
    )
    target_values = locate_values(
        banded_histogram.join(target_bands, [*keys, "band"]), keys, rank_selector
    )
    return target_values.groupBy(*keys).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _fractional_rank(group_size: Column, quantile: float) -> Column:
    return (group_size - 1) * quantile + 1


def _overlaps_rank_range(first_rank: Column, last_rank: Column) -> Column:
    return (col("below") < last_rank) & (col("below") + col("weight") >= first_rank)


def _contains_target_rank(rank_selector: RankSelector) -> Column:
    return (col("weight") > 0) & any_of(
        _overlaps_rank_range(*rank_range) for rank_range in rank_selector(col("size"))
    )
