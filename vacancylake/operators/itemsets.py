"""Co-occurrence counts and frequent itemset mining over weighted baskets.

A basket table has `items`, a sorted array of distinct items, and `weight`, the number of rows that
the basket represents. Itemsets are generated within each row and pre-aggregated, so only counts are
shuffled. Unlike an FP-tree, this never collects all baskets for an item in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    posexplode,
    size,
    sort_array,
)

from vacancylake.operators import Materializer
from vacancylake.operators.counts import union_all


def build_weighted_baskets(
    df: DataFrame, basket_column: str, item_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Collect each basket's items and merge identical baskets. `item_column` must have low cardinality."""
    baskets = df.groupBy(basket_column, *keys).agg(
        sort_array(collect_set(item_column)).alias("items")
    )
    return baskets.groupBy(*keys, "items").agg(count("*").alias("weight"))


def count_cooccurrences(baskets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each item pair with `first <= second` as `together`; the diagonal holds single-item counts."""
    exploded_items = baskets.select("*", posexplode("items").alias("position", "first"))
    pairs = exploded_items.withColumn(
        "second", explode(F.slice("items", col("position") + 1, size("items")))
    )
    return pairs.groupBy(*keys, "first", "second").agg(
        F.sum("weight").alias("together")
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, materialize: Materializer
) -> DataFrame:
    """Find every `itemset`, of any size, with `support` of at least `min_support`, level by level (Apriori).

    Infrequent items are pruned from all baskets first. Each level then extends only the materialized
    candidates that were frequent at the previous level. Each level's frequent itemsets are also
    materialized, so Spark knows their size when it decides whether to broadcast them.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), "items", "weight"
    )
    levels = [
        _filter_by_min_support(_extend_itemsets(prefixes), min_support, materialize)
    ]
    frequent_items = levels[0].select(flatten(collect_list("itemset"))).scalar()
    prefixes = _extend_itemsets(
        prefixes.withColumn("items", array_intersect("items", frequent_items))
    )
    while not levels[-1].isEmpty():
        extendable_prefixes = prefixes.filter(size("items") > 0)
        candidates = _extend_itemsets(
            materialize(
                extendable_prefixes.groupBy("itemset", "items").agg(
                    F.sum("weight").alias("weight")
                )
            )
        )
        levels.append(_filter_by_min_support(candidates, min_support, materialize))
        prefixes = candidates.join(levels[-1], "itemset", "left_semi")
    return union_all(levels)


def _filter_by_min_support(
    candidates: DataFrame, min_support: int, materialize: Materializer
) -> DataFrame:
    support_counts = candidates.groupBy("itemset").agg(F.sum("weight").alias("support"))
    return materialize(support_counts.filter(col("support") >= min_support))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per remaining item, appending it to `itemset` and keeping only the later items in `items`."""
    return prefixes.select("*", posexplode("items").alias("position", "item")).select(
        concat("itemset", array("item")).alias("itemset"),
        F.slice("items", col("position") + 2, size("items")).alias("items"),
        "weight",
    )
