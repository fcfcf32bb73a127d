"""An exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. Identical sets are deduplicated into one *node*, so duplicates enter the join only once.
2. Similar sets share some of their rarest shingles. All sets whose prefixes contain a given shingle are assigned to a
   *block* keyed by their lowest hash, the *anchor*. Each set is thus shuffled once per anchor, not once per shingle.
3. A block is hash-partitioned into *tiles* of bounded size, twice if it needs more than one. Each tile is self-joined
   in a `PrefixTree`, and the task emits only a spanning forest of its links.
4. This connects a cluster of near-duplicates in linear time. Any node still outside the largest component of a
   multi-tile block then probes the entire block, so no link that could merge two components is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from vacancylake.llm.batches import pickle_by_value
from vacancylake.llm.joins import look_up
from vacancylake.llm.key_filter import KeyFilter
from vacancylake.llm.prefix_tree import PrefixTree
from vacancylake.llm.shingle_sets import ShingleSetEncoder
from vacancylake.llm.stars import EDGE_SCHEMA, to_star_edges, find_component_roots
from vacancylake.operators import Materializer
from vacancylake.operators.groups import with_group_totals
from vacancylake.sources.scratch import ScratchSpace, eager_shuffle_cleanup, materialize

# Target shingles per tile. Small sets are given a minimum weight, which also bounds the number of sets per tile.
_TILE_SHINGLES, _LEAST_WEIGHT = 1 << 17, 256

# Small blocks are packed together up to about this many shingles, to reduce the number of Python UDF calls.
_PACK_SHINGLES = 1 << 15


@dataclass(frozen=True)
class JaccardOptions:
    """Two sets of `shingle_words`-word shingles are linked if their Jaccard similarity is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"unusable options: {self}")

    def prefix_length(self, size: int) -> int:
        """Return how many of a set's shingles a match may lack, plus a margin to filter out coincidental overlaps."""
        return size * (100 - self.percent) // 100 + 3 + size // 25

    def least_hits(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set and any match: the margin of the smallest possible match."""
        min_match_size = size - floor(size * (100 - self.percent) / 100)
        return least(min_match_size, 3 + floor(min_match_size / 25))


def similarity_groups(
    documents: DataFrame,
    options: JaccardOptions = JaccardOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `documents`.

    Each connected component is identified by its smallest document id, or null if all its ids are null.
    Shingles are defined in `shingles` and identified by a 64-bit hash. A null or blank text has no shingles and no
    links. The threshold is inclusive. Duplicate rows are preserved and linked like any other identical texts.
    Empty input gives empty output, and other columns are ignored regardless of their names.

    `count_links` adds `n_links`, the number of other rows each row is linked to. This does not emit pairs either,
    but requires a pairwise comparison of all distinct texts in a cluster of near-duplicates.
    """
    spark = documents.sparkSession
    texts = documents.select(doc_id, unhex(sha2(text, 256)), text).toDF(
        "doc_id", "text_id", "text"
    )
    with eager_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        encoder = ShingleSetEncoder(texts, options.shingle_words)
        encoded = texts.select(
            "doc_id", "text_id", encoder.of("text", options.prefix_length).alias("set")
        )
        prefixes = scratch.keep(encoded.select("doc_id", "text_id", "set.*"))
        nodes = scratch.keep(_deduplicate_sets(prefixes))
        members = scratch.keep(_assign_blocks(prefixes, nodes, options, scratch.keep))
        block_join = _BlockJoin(
            members,
            _build_member_shingles(texts, nodes, members, encoder, scratch.keep),
            options.percent,
        )

        components = _with_component_ids(nodes, block_join.components(scratch.keep))
        if count_links:
            link_count = col("copies") - 1 + zeroifnull("partners")
            components = components.join(
                block_join.partners(), "node", "left"
            ).withColumn("n_links", link_count)
        has_links = (col("copies") > 1) | (col("sets") > 1)
        value_cols = ["component_id", *(["n_links"] if count_links else [])]
        components = scratch.keep(
            components.filter(has_links).select(col("digest").alias("key"), *value_cols)
        )
        result = look_up(
            prefixes.select("doc_id", "size", "digest"),
            col("digest"),
            components,
            "class",
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("class.component_id", "doc_id").alias("component_id"),
            *([zeroifnull("class.n_links").alias("n_links")] if count_links else []),
        )
        return materialize(result, "similarity-groups")


def _deduplicate_sets(prefixes: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty set, with its number of `copies`, smallest document id and a text id."""
    aggregates = (
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.min("text_id").alias("text_id"),
    )
    sets = prefixes.filter(col("size") > 0).groupBy("digest", "size").agg(*aggregates)
    return sets.withColumn("node", monotonically_increasing_id())


def _assign_blocks(
    prefixes: DataFrame, nodes: DataFrame, options: JaccardOptions, keep: Materializer
) -> DataFrame:
    """Return each candidate `node` with its `weight`, and the `anchor` and `tiles` of each of its blocks.

    Matching sets share at least `least_hits` prefix shingles. Each can therefore skip its lowest-overlap blocks, if
    they total under half that many hits, and the pair still shares a block. This prunes blocks of coincidental phrases.
    """
    set_hash = xxhash64("digest")
    postings = prefixes.select(set_hash.alias("tag"), "shingles").select(
        "tag", explode("shingles").alias("shingle")
    )
    hash_ranges = postings.groupBy("shingle").agg(
        F.min("tag").alias("anchor"), F.max("tag").alias("highest")
    )
    shared_shingles = keep(
        hash_ranges.filter(col("anchor") < col("highest")).drop("highest")
    )
    # Shingles of large clusters are hot keys. Each has one row on the right, so Spark's skew join handling splits them.
    hits = (
        postings.filter(
            KeyFilter(shared_shingles.select("shingle")).condition("shingle")
        )
        .join(shared_shingles, "shingle")
        .groupBy("tag", "anchor")
        .count()
    )
    window = Window.partitionBy("tag")
    min_hits = col("copies") * options.least_hits(col("size"))
    hit_totals = {
        "hits": F.sum("count").over(window),
        "hits_so_far": F.sum("count").over(window.orderBy("count", "anchor")),
    }
    members = (
        nodes.join(hits.withColumns(hit_totals), set_hash == col("tag"))
        .filter((col("hits") >= min_hits) & (2 * col("hits_so_far") >= min_hits))
        .select("node", greatest("size", lit(_LEAST_WEIGHT)).alias("weight"), "anchor")
    )
    return (
        _with_tiles(keep(members), "tiles")
        .filter(col("block_weight") > col("weight"))
        .drop("block_weight")
    )


def _with_tiles(members: DataFrame, name: str) -> DataFrame:
    """Add `block_weight`, the total weight per anchor, and a column `name` with the block's tile count."""
    weighted = with_group_totals(
        members, ["anchor"], "node", block_weight=(F.sum("weight"), F.sum)
    )
    return weighted.withColumn(name, ceil(col("block_weight") / _TILE_SHINGLES))


def _build_member_shingles(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    encoder: ShingleSetEncoder,
    keep: Materializer,
) -> DataFrame:
    """Return each member's `copies`, `blocks` and full `shingles`, computed late as they are larger than the text."""
    blocks = members.groupBy("node").agg(
        collect_list(struct("anchor", "tiles")).alias("blocks")
    )
    candidates = keep(
        nodes.join(blocks, "node").select("text_id", "node", "copies", "blocks")
    )
    key = xxhash64("text_id")
    candidate_texts = texts.filter(
        KeyFilter(candidates.select(key)).condition(key)
    ).dropDuplicates(["text_id"])
    shingles = encoder.of("text")["shingles"].alias("shingles")
    return keep(
        candidate_texts.join(candidates, "text_id").select(
            "node", "copies", "blocks", shingles
        )
    )


def _with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `component_id` of each node, and the number of `sets` in its component."""
    labelled = nodes.join(roots, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    totals = {"component_id": (F.min("first_id"), F.min), "sets": (count("*"), F.sum)}
    return with_group_totals(labelled, ["component"], "node", **totals)


@dataclass(frozen=True)
class _BlockJoin:
    """Self-joins the `members` of each block. `sets` holds their shingles."""

    members: DataFrame
    sets: DataFrame
    percent: int

    def components(self, keep: Materializer) -> DataFrame:
        """Return each linked `node` with its `component`, in the same format as `connected_components`."""
        percent = self.percent

        def build_edges(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            left, right = np.nonzero(_find_links(indexed, probes, percent))
            return to_star_edges(
                indexed["node"].to_numpy()[left], probes["node"].to_numpy()[right]
            )

        def self_join(pack: pa.Table) -> pa.Table:
            return build_edges(pack, pack)

        roots = find_component_roots(
            keep(
                self._packs()
                .groupBy("pack")
                .applyInArrow(pickle_by_value(self_join), EDGE_SCHEMA)
            ),
            keep,
        )
        unmerged = keep(self._outsiders(roots))
        if unmerged.isEmpty():
            return roots
        multi_tile_join = replace(
            self, sets=self.sets.filter(array_max("blocks.tiles") > 1)
        )
        return find_component_roots(
            keep(
                multi_tile_join._probed(unmerged, build_edges, EDGE_SCHEMA).union(roots)
            ),
            keep,
        )

    def partners(self) -> DataFrame:
        """Sum the copies of all other sets linked to each `node`. A pair counts only in its lowest shared block."""
        percent = self.percent

        def count_matches(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            matches = _find_links(indexed, probes, percent)
            if matches.any():
                matches &= (
                    indexed["node"].to_numpy()[:, None] != probes["node"].to_numpy()
                )
                matches &= ~_share_earlier_block(indexed, probes)
            return pa.table(
                {
                    "node": probes["node"],
                    "partners": indexed["copies"].to_numpy() @ matches,
                }
            )

        counts = self._probed(
            self.members, count_matches, "node bigint, partners bigint"
        )
        return counts.groupBy("node").agg(F.sum("partners").alias("partners"))

    def _packs(self) -> DataFrame:
        """Assign each set to the `pack` of each of its tiles. A second partitioning connects the tiles of the first."""
        num_packs = (
            self.members.agg(F.sum("weight")).first()[0] or 0
        ) // _PACK_SHINGLES + 1
        round_id = explode(sequence(lit(1), least("tiles", lit(2))))
        tile = pmod(xxhash64("node", "anchor", "deal"), "tiles")
        exploded = self.sets.select("node", "shingles", inline("blocks")).withColumn(
            "deal", round_id
        )
        return exploded.select(
            "node",
            "shingles",
            pmod(xxhash64("anchor", "deal", tile), lit(num_packs)).alias("pack"),
        )

    def _outsiders(self, roots: DataFrame) -> DataFrame:
        """Return the members of multi-tile blocks that are not in their block's largest component."""
        members = self.members.filter(col("tiles") > 1).join(roots, "node", "left")
        members = members.withColumn("component", coalesce("component", "node"))
        sizes = members.groupBy("anchor", "component").count()
        largest = sizes.groupBy("anchor").agg(
            max_by("component", struct("count", "component")).alias("component")
        )
        return members.join(largest, ["anchor", "component"], "left_anti").drop(
            "component"
        )

    def _probed(
        self,
        probes: DataFrame,
        join_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Pair each tile of `probes` with every tile of its block, and apply `join_fn` to each pair."""

        def replicate_tiles(
            members: DataFrame, own_col: str, other_col: str
        ) -> DataFrame:
            tiles = {
                own_col: pmod(xxhash64("node"), own_col) + 1,
                other_col: explode(sequence(lit(1), other_col)),
            }
            replicated = members.select(
                "node",
                "anchor",
                *(tile.alias(f"of_{name}") for name, tile in tiles.items()),
            )
            return replicated.join(self.sets, "node")

        probes = _with_tiles(probes, "probe_tiles")
        indexed = self.members.join(
            probes.select("anchor", "probe_tiles").distinct(), "anchor"
        )
        cogroup_keys = ["anchor", "of_tiles", "of_probe_tiles"]
        sides = replicate_tiles(indexed, "tiles", "probe_tiles"), replicate_tiles(
            probes, "probe_tiles", "tiles"
        )
        left, right = (
            side.toDF(*side.columns).groupBy(*cogroup_keys) for side in sides
        )
        return left.cogroup(right).applyInArrow(pickle_by_value(join_fn), schema)


def _find_links(indexed: pa.Table, probes: pa.Table, percent: int) -> np.ndarray:
    return PrefixTree(indexed["shingles"].to_numpy()).join(
        probes["shingles"].to_numpy(), percent
    )


def _share_earlier_block(indexed: pa.Table, probes: pa.Table) -> np.ndarray:
    """Return a mask of the (indexed set, probe) pairs that also share a block with a lower anchor than this one."""
    blocks = pa.chunked_array(
        [*indexed["blocks"].chunks, *probes["blocks"].chunks]
    ).combine_chunks()
    anchors = blocks.flatten().field("anchor").to_numpy()
    row_indices = blocks.value_parent_indices().to_numpy()
    shares_block = np.zeros((len(indexed), len(probes)), bool)
    is_indexed = row_indices < len(indexed)
    shared_anchors = np.intersect1d(anchors[is_indexed], anchors[~is_indexed])
    for anchor in shared_anchors[shared_anchors < indexed["anchor"][0].as_py()]:
        in_block = anchors == anchor
        shares_block[
            np.ix_(
                row_indices[in_block & is_indexed],
                row_indices[in_block & ~is_indexed] - len(indexed),
            )
        ] = True
    return shares_block
