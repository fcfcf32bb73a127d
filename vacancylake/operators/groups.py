"""Per-group operators that keep tasks balanced under heavy key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, max_by, min_by, pmod, struct, xxhash64

_NUM_SALT_BUCKETS = 1024


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row of each group by `order_by`, with all its columns and any `extra_aggs` over the group.

    Uses an aggregation instead of a window, so each task shuffles only one row per group.
    """
    return _select_row_per_group(max_by, df, keys, order_by, extra_aggs)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row of each group by `order_by`; see `get_last_per_group`."""
    return _select_row_per_group(min_by, df, keys, order_by, extra_aggs)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    **aggregates: tuple[Column, Callable[[str], Column]]
) -> DataFrame:
    """Add group-level aggregates to every row, as an unordered window would.

    Each aggregate is a pair of a partial aggregate expression and its merge function, such as
    `(F.count("*"), F.sum)`. Groups are salted by `row_id`, so the window sees only one row per salt
    bucket. The results are joined back on the keys and salt. Keys must not be null.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(row_id), lit(_NUM_SALT_BUCKETS)))
    partial_totals = salted_df.groupBy(*keys, "salt").agg(
        *(partial.alias(name) for name, (partial, _) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: merge(name).over(group_window)
            for name, (_, merge) in aggregates.items()
        }
    )
    return salted_df.join(group_totals, [*keys, "salt"]).drop("salt")


def _select_row_per_group(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    row_struct = struct(*(name for name in df.columns if name not in keys))
    grouped_df = df.groupBy(*keys).agg(
        select_fn(row_struct, struct(*order_by)).alias("picked"), *extra_aggs
    )
    return grouped_df.select(
        *("picked.*" if name == "picked" else name for name in grouped_df.columns)
    )
