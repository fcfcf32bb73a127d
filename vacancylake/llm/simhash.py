"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point by one step, so the Manhattan distance between two points is
a lower bound on the fingerprints' Hamming distance. A range join on a grid of unit cells finds
candidate pairs, and only their fingerprints are compared.

Exact duplicates share a fingerprint and enter the join once. The distinct fingerprints of a large
near-duplicate cluster spread over many cells, and none can have more matches than there are bit
patterns within the distance threshold, so the cost is not quadratic in the cluster size.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    shiftleft,
    shiftright,
    struct,
)

from vacancylake.llm.batches import pickle_by_value
from vacancylake.llm.corpus import unused_column_name, row_digest
from vacancylake.llm.joins import look_up
from vacancylake.llm.shingles import hash_shingles
from vacancylake.llm.stars import find_component_roots
from vacancylake.sources.scratch import ScratchSpace, materialize

_FINGERPRINT_BITS = 64
_SHINGLES_PER_CHUNK = 65_535
_FINGERPRINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings: `shingle_words` words per shingle, and matches up to a Hamming distance of `max_distance`.

    `segment_bits` only affects performance. With 2, about one in 2**36 pairs of unrelated documents
    is compared; wider segments shuffle fewer rows but produce far more candidate pairs.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8, 16)
        ):
            raise ValueError(f"unusable options: {self}")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a whole text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. A text shorter than the shingle size is treated as
    one shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_bitwise_majority_vote, hash_shingles(texts, shingle_words)), pa.int64()
        )

    return arrow_udf(pickle_by_value(compute_fingerprints), "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `documents`.

    `component_id` is the smallest id in the row's connected component, or null if all its ids are null.
    Null and blank texts are matched like any other text. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored regardless of their names.
    """
    members = _with_components(
        documents.select(col(doc_id).alias("doc_id"), col(text).alias("text")), options
    )
    groups = members.groupBy(col("component").alias("key")).agg(
        F.min("doc_id").alias("id"), count("*").alias("n")
    )
    component_ids = materialize(
        groups.filter(col("n") > 1).drop("n"), "component-names"
    )
    labelled = look_up(members, col("component"), component_ids, "first")
    return labelled.select(
        "doc_id", "fingerprint", coalesce("first.id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per component, choosing the smallest id (nulls last).

    All columns are preserved regardless of their names, and empty input gives empty output.
    """
    # Unlike a struct, a string key keeps its type when read back, so the window and the join share a shuffle.
    row_key = concat_ws(" ", row_digest(documents), doc_id)
    members = _with_components(
        documents.select(row_key, doc_id, text).toDF("row", "id", "text"), options
    )
    key_col = unused_column_name(documents, "row")
    row_number_col = unused_column_name(documents, "turn")
    keys_to_keep = members.groupBy("component").agg(
        min_by("row", struct(isnull("id"), "id", "row")).alias(key_col)
    )
    # Spark turns the row number filter into a limit before and after the shuffle, so heavy duplication stays cheap.
    ranked = documents.withColumn(key_col, row_key).withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(keys_to_keep.select(key_col), key_col)
        .drop(key_col, row_number_col)
    )


def find_similar_pairs(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return every matching pair of distinct `fingerprint` values as `node` > `neighbour`. Pairs may repeat.

    Each side of the join is expanded to the cells within half of `max_distance` of its point. Two points
    share a cell if and only if their Manhattan distance is at most `max_distance`.
    """
    segment_bits = options.segment_bits
    max_distance = options.max_distance
    points = fingerprints.select(
        "fingerprint", _cell_key(col("fingerprint"), segment_bits).alias("cell")
    )
    left = _expand_to_nearby_cells(
        points, max_distance - max_distance // 2, segment_bits
    ).toDF("node", "cell")
    right = _expand_to_nearby_cells(points, max_distance // 2, segment_bits).toDF(
        "neighbour", "cell"
    )
    node = col("node")
    neighbour = col("neighbour")
    is_match = (node > neighbour) & (
        bit_count(node.bitwiseXOR(neighbour)) <= max_distance
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into cells, so it might broadcast a side.
    return left.join(right.hint("merge"), "cell").filter(is_match).drop("cell")


def _bitwise_majority_vote(hashes: np.ndarray) -> int:
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def _cell_key(fingerprint: Column, segment_bits: int) -> Column:
    """Build the grid cell's join key by replacing each fingerprint segment with its popcount."""
    popcounts = (
        shiftleft(
            bit_count(
                shiftright(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
            ).cast("bigint"),
            shift,
        )
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    )
    return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)


def _expand_to_nearby_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    moves = [
        (0, 0),
        *(
            (shift, step)
            for shift in range(0, _FINGERPRINT_BITS, segment_bits)
            for step in (-1, 1)
        ),
    ]
    moves = array(
        *(
            struct(lit(shift).alias("shift"), lit(step).alias("step"))
            for shift, step in moves
        )
    )
    popcount = call_function("shiftright", col("cell"), col("shift")).bitwiseAND(
        2**segment_bits - 1
    )
    new_popcount = popcount + col("step")
    cell = col("cell").bitwiseXOR(
        call_function("shiftleft", popcount.bitwiseXOR(new_popcount), col("shift"))
    )
    for hop in range(radius):
        points = points.select("*", inline(moves)).filter(
            new_popcount.between(0, segment_bits)
        )
        points = points.select("fingerprint", cell.alias("cell"))
        if hop:
            points = points.distinct()
    return points


def _with_components(documents: DataFrame, options: SimHashOptions) -> DataFrame:
    """Replace `text` with `fingerprint` and `component`, the smallest fingerprint in the connected component."""
    with ScratchSpace(documents.sparkSession) as scratch:
        hashed = scratch.keep(
            documents.withColumn(
                "fingerprint", simhash("text", options.shingle_words)
            ).drop("text")
        )
        # Each fingerprint explodes into dozens of cells, which Spark ignores when it coalesces small partitions.
        num_partitions = hashed.count() // _FINGERPRINTS_PER_TASK + 1
        edges = scratch.keep(
            find_similar_pairs(
                hashed.select("fingerprint").distinct().repartition(num_partitions),
                options,
            )
        )
        roots = find_component_roots(edges, scratch.keep).withColumnRenamed(
            "node", "key"
        )
        members = look_up(hashed, col("fingerprint"), roots, "root")
        members = members.withColumn(
            "component", coalesce("root.component", "fingerprint")
        ).drop("root")
        return materialize(members, "near-duplicates")
