"""Approximate nearest neighbour search with one-bit quantization, based on RaBitQ (Gao and Long, SIGMOD 2024).

Each vector is centred, normalized and randomly rotated, and only the sign of each coordinate is stored.
Together with two scalars, these bits give an unbiased estimate of any inner product and an error
bound. Exact distances are computed only for vectors that the bound cannot prune.

The index is partitioned into inverted lists (IVF), and each query scans only the codes in its nearest
lists. The number of probes needed depends on the data, so it is calibrated on a sample of the queries.
To handle skew, large lists and their queries are hash-partitioned by id into blocks of bounded size.
Neither side is broadcast, and each block returns at most `k` rows per query, even with many duplicate vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import delimited, flat_bytes, pickle_by_value
from vacancylake.llm.coarse_lists import CoarseQuantizer, as_matrix
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import create_small_table

_QUERY_BATCH_SIZE = 128

# Number of sample queries that scan every list to calibrate the probe count.
_TRIAL_QUERIES = 200

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "probe": pa.int32(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors as binary codes of length `bits`. Zero-padding to that length tightens the error bound."""

    centre: np.ndarray
    bits: int
    seed: int

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and distance from the centre."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.bits, len(self.centre))
        )
        rotation, upper_triangular = np.linalg.qr(gaussian)
        rotation *= np.sign(np.diag(upper_triangular))
        centred = vectors - self.centre
        radii = np.linalg.norm(centred, axis=1)
        return (centred / np.where(radii > 0, radii, 1)[:, None]) @ rotation.T, radii

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return each vector's bit-packed `code`, its `radius`, and the `cosine` between its code and direction."""
        directions, radii = self.rotate(vectors)
        packed = np.packbits(directions > 0)
        codes = delimited(packed, np.arange(0, len(packed) + 1, self.bits // 8)).cast(
            pa.binary()
        )
        cosines = np.abs(directions).sum(axis=1) / math.sqrt(self.bits)
        return {
            "code": codes,
            "radius": radii,
            "cosine": np.where(cosines > 0, np.minimum(cosines, 1), 1),
        }


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of `id`, `vector`, `code`, `radius`, `cosine` and `list`, with its fitted quantizers."""

    entries: DataFrame
    quantizer: Quantizer
    lists: CoarseQuantizer


@dataclass(frozen=True)
class SearchOptions:
    """Options for k-nearest neighbour search.

    `recall` is the target recall at `k`, used to calibrate the probe count on sample queries; 1 probes every list.
    `confidence` is the width of the error bound in standard deviations: at 3, a true neighbour in a probed
    list is missed less than once in 700 times. Each block holds about `block_values` vector components.
    """

    k: int = 10
    recall: float = 0.97
    confidence: float = 3.0
    block_values: int = 1 << 20


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    list_rows: int = 1024,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows. The centre is their overall mean; only the coarse quantizer is fitted on a bounded sample.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    most_common = (
        valid_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimension = most_common.length if most_common else 0
    valid_df = valid_df.where(size("vector") == dimension)
    means = (
        valid_df.select(posexplode("vector")).groupBy("pos").agg(avg("col")).collect()
    )
    quantizer = Quantizer(
        np.array([mean for _, mean in sorted(means)]),
        -(-max(dimension, min_bits) // 64) * 64,
        seed,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            index_columns = quantizer.encode(matrix) | {
                "list": coarse_quantizer.nearest(matrix, 1)[:, 0]
            }
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"], **index_columns}
            )

    schema = f"id bigint, vector {dict(valid_df.dtypes)['vector']}, code binary, radius double, cosine double, list int"
    with ScratchSpace(vectors.sparkSession) as scratch:
        deduped_df = scratch.keep(_deduplicate_by_id(valid_df))
        coarse_quantizer = CoarseQuantizer.fitted(
            deduped_df, deduped_df.count(), dimension, list_rows
        )
        return VectorIndex(
            materialize(
                deduped_df.mapInArrow(pickle_by_value(encode_batches), schema),
                "vector-index",
            ),
            quantizer,
            coarse_quantizer,
        )


def search(
    index: VectorIndex,
    queries: DataFrame,
    options: SearchOptions = SearchOptions(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank` (from 1), `vec_id` and `distance`.

    Distances are Euclidean and computed in double precision from the original vectors; ties go to the
    smaller id. The entry with the query's own id is excluded. Queries are validated and deduplicated
    as in `build_index`. A query with fewer than `k` candidates returns all of them, so an empty index
    returns no rows. Extra columns are ignored.
    """
    valid_queries = _filter_valid_vectors(queries, vec_id, vector).where(
        size("vector") == len(index.quantizer.centre)
    )
    valid_queries = materialize(_deduplicate_by_id(valid_queries), "queries")
    sizes = dict(index.entries.groupBy("list").count().collect())
    num_probes = len(index.lists.centroids)
    if num_probes > 1 and options.recall < 1:
        trial_results = _scan(
            index,
            valid_queries.orderBy(xxhash64("id")).limit(_TRIAL_QUERIES),
            sizes,
            num_probes,
            options,
        )
        probe_cutoff = (
            trial_results.agg(
                percentile_approx("probe", options.recall, 100_000)
            ).first()[0]
            or 0
        )
        # Probe enough lists to hold `k` neighbours, even if a query is routed to the smallest ones.
        is_insufficient = (
            np.cumsum(sorted(sizes.get(list_id, 0) for list_id in range(num_probes)))
            <= options.k
        )
        num_probes = min(num_probes, max(probe_cutoff, int(is_insufficient.sum())) + 1)
    return _scan(index, valid_queries, sizes, num_probes, options).drop("probe")


def _scan(
    index: VectorIndex,
    asked: DataFrame,
    sizes: dict[int, int],
    num_probes: int,
    options: SearchOptions,
) -> DataFrame:
    """Search each query's `num_probes` nearest lists. `probe` is the 0-based rank of the list holding the neighbour."""
    quantizer = index.quantizer
    block_rows = max(1, options.block_values // max(1, len(index.quantizer.centre)))
    routed = materialize(
        asked.withColumn("lists", index.lists.probed_by("vector", num_probes)),
        "routed-queries",
    )
    asked = routed.select("id", "vector", posexplode("lists").alias("probe", "list"))
    query_counts = asked.groupBy("list").count().collect()
    block_counts = [
        (list_id, sizes.get(list_id, 0) // block_rows + 1, count // block_rows + 1)
        for list_id, count in query_counts
    ]

    def group_by_block(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        layout = create_small_table(
            df.sparkSession, block_counts, "list int, entry_block int, query_block int"
        )
        block_ids = {
            salt_col: pmod(F.hash("id"), salt_col) + 1,
            replica_col: explode(sequence(lit(1), replica_col)),
        }
        return (
            df.join(broadcast(layout), "list")
            .withColumns(block_ids)
            .groupBy(*layout.columns)
        )

    def search_block(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return (
            _find_nearest_neighbours(quantizer, queries, entries, options)
            if len(queries) and len(entries)
            else _NEIGHBOURS_SCHEMA.empty_table()
        )

    cogrouped = group_by_block(asked, "query_block", "entry_block").cogroup(
        group_by_block(index.entries, "entry_block", "query_block")
    )
    candidates = cogrouped.applyInArrow(
        pickle_by_value(search_block), from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "distance", "probe").where(
        col("rank") <= options.k
    )


def estimate_distances(
    quantizer: Quantizer, queries: np.ndarray, entries: pa.Table, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated squared distances to all entries and their error bounds, using only the codes."""
    bits = np.unpackbits(flat_bytes(entries["code"].combine_chunks())[0]).reshape(
        -1, quantizer.bits
    )
    signs = bits.astype(np.float32) * 2 - 1
    radii = entries["radius"].to_numpy()
    cosines = entries["cosine"].to_numpy()
    squared_radii = radii**2
    scales = 2 * radii / (cosines * math.sqrt(quantizer.bits))
    errors = (
        2
        * radii
        * confidence
        * np.sqrt((1 - cosines**2) / (quantizer.bits - 1))
        / cosines
    )
    directions, query_radii = quantizer.rotate(queries)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for dot_products, radius in zip(
            directions[batch].astype(np.float32) @ signs.T,
            query_radii[batch],
            strict=True,
        ):
            yield squared_radii + radius * (
                radius - scales * dot_products
            ), radius * errors


def _find_nearest_neighbours(
    quantizer: Quantizer, queries: pa.Table, entries: pa.Table, options: SearchOptions
) -> pa.Table:
    """Return each query's `k` nearest neighbours within one block.

    The largest exact distance among the `k` best estimates is the pruning threshold. Other entries are
    reranked by exact distance only if their lower bound does not exceed it.
    """
    ids = entries["id"].to_numpy()
    vectors = as_matrix(entries["vector"].combine_chunks())
    k = options.k
    query_ids = queries["id"].to_numpy()
    query_vectors = as_matrix(queries["vector"].combine_chunks())
    results = []
    for i, (estimates, errors) in enumerate(
        estimate_distances(quantizer, query_vectors, entries, options.confidence)
    ):
        is_candidate = ids != query_ids[i]
        if is_candidate.sum() > k:
            top_k = np.argpartition(np.where(is_candidate, estimates, np.inf), k - 1)[
                :k
            ]
            is_candidate &= estimates - errors <= np.square(
                vectors[top_k] - query_vectors[i]
            ).sum(axis=1).max() * (1 + 1e-9)
            is_candidate[top_k] = True
        distances = np.sqrt(
            np.square(vectors[is_candidate] - query_vectors[i]).sum(axis=1)
        )
        order = np.lexsort((ids[is_candidate], distances))[:k]
        results.append(
            (np.full(len(order), i), ids[is_candidate][order], distances[order])
        )
    query_indices, neighbour_ids, distances = map(
        np.concatenate, zip(*results, strict=True)
    )
    return pa.table(
        [
            query_ids[query_indices],
            queries["probe"].take(query_indices),
            neighbour_ids,
            distances,
        ],
        _NEIGHBOURS_SCHEMA,
    )


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = vectors.select(
        col(vec_id).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))
