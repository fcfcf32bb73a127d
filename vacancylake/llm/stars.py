"""Connected components of a document graph, with edges first reduced to star graphs within each partition."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacancylake.llm.batches import pickle_by_value
from vacancylake.operators import Materializer
from vacancylake.operators.components import connected_components

EDGE_SCHEMA = "node bigint, neighbour bigint"

_LINKS_PER_BLOCK = 1_000_000
_BATCHES_PER_BLOCK = 128


def find_component_roots(links: DataFrame, keep: Materializer) -> DataFrame:
    """Run `connected_components` on materialized edges, reducing each block locally first to cut distributed work."""

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            yield from to_star_edges(
                *(column.to_numpy() for column in pa.Table.from_batches(block).columns)
            ).to_batches()

    coalesced = links.coalesce(links.count() // _LINKS_PER_BLOCK + 1)
    return connected_components(
        coalesced.mapInArrow(pickle_by_value(reduce_edges), EDGE_SCHEMA), keep
    )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_leaf = nodes != nodes[parent]
    return pa.table({"node": nodes[is_leaf], "neighbour": nodes[parent][is_leaf]})
