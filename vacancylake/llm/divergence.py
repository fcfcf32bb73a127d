"""Measure term frequency divergence between corpus sources, and between each source and its language overall.

Tasks count terms with Arrow compute kernels and shuffle the partial counts, in columnar form, to a *shard* chosen by
hashing the term. Even the most frequent term therefore costs only one entry per source and slice of text. Each shard
merges its counts incrementally. Divergences are sums over terms, so a shard needs only the totals for its language to
compute its partial sums. All arithmetic uses integers, and results do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm.batches import bounded_slices, flat_bytes, pickle_by_value
from vacancylake.llm.span_hashes import xxh64
from vacancylake.sources.scratch import ScratchSpace, eager_shuffle_cleanup, materialize

# All ASCII characters except letters.
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_SLICE_BYTES = 16 << 20
_TEXT_BYTES_PER_SHARD = 32 << 20
_ENTRIES_PER_MERGE = 1_000_000

_GROUP_FIELDS = {"lang": pa.string(), "source": pa.string()}
_INT_LIST = pa.list_(pa.int32())
_PARTIAL_SCHEMA = pa.schema(
    {
        **_GROUP_FIELDS,
        "shard": pa.int64(),
        "terms": pa.string(),
        "counts": _INT_LIST,
        "documents": _INT_LIST,
    }
)
_MERGED_SCHEMA = pa.schema(
    {
        **_GROUP_FIELDS,
        "shard": pa.int64(),
        "term": pa.string(),
        "term_no": pa.int32(),
        "count": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {**_GROUP_FIELDS, "is_term": pa.bool_(), "item": pa.string(), "value": pa.int64()}
)


@dataclass(frozen=True)
class AuditOptions:
    """Settings for `audit_sources`.

    A term must appear in at least `min_documents` documents of a language to be included in its vocabulary.
    Up to `top_terms` terms are reported per source.
    """

    min_documents: int = 3
    top_terms: int = 200


class AuditResult(NamedTuple):
    """Two DataFrames with `lang`, `source`, an item column, `value` and `rank` (by descending value, then item).

    In `pairs`, the item is an `other_source` in the same language, and the value is the chi-square divergence from it.
    In `terms`, the item is a `term` that occurs in the source and is overrepresented relative to the language,
    and the value is its chi-square contribution.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    documents: DataFrame,
    options: AuditOptions = AuditOptions(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> AuditResult:
    """Compare term frequencies across the sources of each language using chi-square divergence.

    A term is a run of lowercased ASCII letters and non-ASCII characters. Its smoothed frequency in a source or language
    is `1 + floor(10**9 * (count + 1) / (N + V))`, where V is the vocabulary size and N is the total count of vocabulary
    terms there. A frequency p compared with a reference frequency q contributes `floor((p - q)**2 / q)`.

    A null text, language or source is treated as empty, and duplicate rows all count. Sources without terms are still
    compared, and all values are 0 for a language with an empty vocabulary. Empty input returns no rows, and other
    columns are ignored.
    """
    input_cols = {"lang": lang, "source": source, "text": text}
    texts = documents.select(
        *(coalesce(col(name).cast("string"), lit("")) for name in input_cols.values())
    )
    texts = texts.toDF(*input_cols)
    spark = documents.sparkSession

    def score_shard(counts: pa.Table, totals: pa.Table) -> pa.Table:
        shard = _Shard(counts, totals)
        return pa.concat_tables([shard.pair_sums(), shard.top_terms(options.top_terms)])

    with eager_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        groups = scratch.keep(
            texts.groupBy(*_GROUP_FIELDS).agg(
                F.sum(octet_length("text")).alias("volume")
            )
        )
        num_shards = (
            groups.agg(F.sum("volume")).first()[0] or 0
        ) // _TEXT_BYTES_PER_SHARD
        num_shards = max(num_shards, spark.sparkContext.defaultParallelism)
        counts = scratch.keep(_count_terms(texts, num_shards, options.min_documents))
        totals = _compute_group_totals(groups, counts).withColumn(
            "shard", explode(sequence(expr("0L"), lit(num_shards - 1)))
        )
        cogrouped = counts.groupBy("lang", "shard").cogroup(
            scratch.keep(totals).groupBy("lang", "shard")
        )
        scores = materialize(
            cogrouped.applyInArrow(
                pickle_by_value(score_shard), from_arrow_schema(_FINDINGS_SCHEMA)
            ),
            "divergences",
        )

    rank = row_number().over(
        Window.partitionBy(*_GROUP_FIELDS).orderBy(desc("value"), "item")
    )
    pairs = (
        scores.where(~col("is_term"))
        .groupBy(*_GROUP_FIELDS, "item")
        .agg(F.sum("value").alias("value"))
    )
    terms = scores.where("is_term").drop("is_term").withColumn("rank", rank)
    return AuditResult(
        pairs.withColumn("rank", rank).withColumnRenamed("item", "other_source"),
        terms.where(col("rank") <= options.top_terms).withColumnRenamed("item", "term"),
    )


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute `1 + 10**9 * (count + 1) // total`. Long division avoids int64 overflow for totals below 2**53."""
    totals = np.maximum(totals, 1)
    quotients, remainders = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, totals)
        quotients = quotients * 1000 + digits
    return 1 + quotients


def _count_terms(texts: DataFrame, num_shards: int, min_documents: int) -> DataFrame:
    """Count each vocabulary `term` per source that contains it. `term_no` is its zero-based index in the shard."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                yield _compute_partial_counts(batch[row_slice], num_shards)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_counts(batches, min_documents).to_batches()

    partial_counts = texts.mapInArrow(
        pickle_by_value(count_batches), from_arrow_schema(_PARTIAL_SCHEMA)
    )
    return partial_counts.groupBy("lang", "shard").applyInArrow(
        pickle_by_value(merge_shard), from_arrow_schema(_MERGED_SCHEMA)
    )


def _compute_group_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's `total` count of vocabulary terms and the `vocabulary` size of its language."""
    totals = counts.groupBy(*_GROUP_FIELDS).agg(F.sum("count").alias("total"))
    shard_sizes = counts.groupBy("lang", "shard").agg(
        (F.max("term_no") + 1).alias("terms")
    )
    vocab_sizes = shard_sizes.groupBy("lang").agg(F.sum("terms").alias("vocabulary"))
    return (
        groups.select(*_GROUP_FIELDS)
        .join(totals, list(_GROUP_FIELDS), "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
    )


def _compute_partial_counts(batch: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Return one row per group and shard with its space-separated terms, their counts and document frequencies."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]).cast(pa.binary()), _SEPARATORS
    )
    terms = tokens.flatten().dictionary_encode()
    occurrences = pa.table(
        {
            "document": pc.list_parent_indices(tokens).cast(pa.int32()),
            "term": terms.indices,
        }
    )
    counts_by_doc = occurrences.group_by(
        ["document", "term"], use_threads=False
    ).aggregate([([], "count_all")])

    langs, sources = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_FIELDS
    )
    _, first_rows, group_ids = np.unique(
        langs * len(batch) + sources, return_index=True, return_inverse=True
    )
    counts_by_group = (
        counts_by_doc.append_column(
            "group", pa.array(group_ids, pa.int32()).take(counts_by_doc["document"])
        )
        .group_by(["group", "term"], use_threads=False)
        .aggregate([("count_all", "sum"), ("document", "count")])
        .filter(pc.field("term") != terms.dictionary.index(b""))
    )

    content, offsets = flat_bytes(terms.dictionary)
    shard_ids = (xxh64(content, offsets[:-1], offsets[1:], seed=0) % num_shards).astype(
        np.int64
    )
    sort_keys = (
        counts_by_group["group"].to_numpy().astype(np.int64) * num_shards
        + shard_ids[counts_by_group["term"].to_numpy()]
    )
    sort_indices = pc.sort_indices(sort_keys).to_numpy()
    starts = np.flatnonzero(np.diff(sort_keys[sort_indices], prepend=-1, append=-1))
    group, shard = np.divmod(sort_keys[sort_indices[starts[:-1]]], num_shards)

    def to_list_array(values: pa.ChunkedArray) -> pa.Array:
        return pa.ListArray.from_arrays(
            starts if starts.size else [0], values.combine_chunks()
        )

    entries = counts_by_group.take(sort_indices)
    joined_terms = pc.binary_join(
        to_list_array(terms.dictionary.take(entries["term"])), b" "
    ).view(pa.string())
    count_columns = to_list_array(entries["count_all_sum"]), to_list_array(
        entries["document_count"]
    )
    group_columns = (batch[name].take(first_rows[group]) for name in _GROUP_FIELDS)
    return pa.record_batch(
        [*group_columns, shard, joined_terms, *count_columns], _PARTIAL_SCHEMA
    )


def _merge_counts(batches: Iterator[pa.RecordBatch], min_documents: int) -> pa.Table:
    """Merge the partial counts for one language and shard, using memory proportional to its distinct entries."""
    names, tables = ["source", "term", "count", "documents"], []

    def sum_counts() -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["source", "term"], use_threads=False
        )
        return grouped.aggregate(
            [("count", "sum"), ("documents", "sum")]
        ).rename_columns(names)

    for batch in batches:
        terms = pc.split_pattern(batch["terms"], " ")
        columns = (
            values.flatten() for values in (terms, batch["counts"], batch["documents"])
        )
        arrays = [batch["source"].take(pc.list_parent_indices(terms)), *columns]
        tables.append(
            pa.table(
                arrays,
                pa.schema(
                    zip(names, [pa.string()] * 2 + [pa.int64()] * 2, strict=True)
                ),
            )
        )
        if sum(map(len, tables)) > 2 * len(tables[0]) + _ENTRIES_PER_MERGE:
            tables = [sum_counts()]

    merged = sum_counts()
    doc_freqs = merged.group_by("term", use_threads=False).aggregate(
        [("documents", "sum")]
    )
    vocabulary = doc_freqs.filter(pc.field("documents_sum") >= min_documents)["term"]
    vocab_counts = merged.append_column(
        "term_no", pc.index_in(merged["term"], vocabulary)
    ).drop_null()
    for name in ("lang", "shard"):
        vocab_counts = vocab_counts.append_column(
            name, pa.repeat(batch[name][0], len(vocab_counts))
        )
    return vocab_counts.select(_MERGED_SCHEMA.names)


class _Shard:
    """Computes divergences from one shard's merged `counts` and the `totals` of all sources in its language."""

    def __init__(self, counts: pa.Table, totals: pa.Table):
        self._lang = totals["lang"][0]
        self._names = totals["source"]
        self._spellings = counts["term"]
        self._source = pc.index_in(counts["source"], self._names).to_numpy()
        self._term = counts["term_no"].to_numpy()
        term_counts = counts["count"].to_numpy()
        source_totals = totals["total"].to_numpy()
        vocab_size = totals["vocabulary"][0].as_py()

        language_counts = np.zeros(self._term.max(initial=-1) + 1, np.int64)
        np.add.at(language_counts, self._term, term_counts)
        self._language_share = shares(language_counts, source_totals.sum() + vocab_size)
        self._share = shares(term_counts, source_totals[self._source] + vocab_size)
        self._absent_share = shares(
            np.zeros_like(source_totals), source_totals + vocab_size
        )

    def pair_sums(self) -> pa.Table:
        """Return this shard's partial divergence for each ordered pair of distinct sources.

        Each sum starts from a cheap baseline that assumes the source has no terms, then corrects for those it has.
        """
        sums = np.empty((len(self._names), len(self._names)), np.int64)
        baseline = self._absent_share[self._source]
        for ref in range(len(self._names)):
            ref_freqs = np.full(len(self._language_share), self._absent_share[ref])
            is_ref = self._source == ref
            ref_freqs[self._term[is_ref]] = self._share[is_ref]
            unique_freqs, terms_per_freq = np.unique(ref_freqs, return_counts=True)
            sums[ref] = (
                _chi_square_terms(self._absent_share[:, None], unique_freqs)
                @ terms_per_freq
            )
            expected = ref_freqs[self._term]
            np.add.at(
                sums[ref],
                self._source,
                _chi_square_terms(self._share, expected)
                - _chi_square_terms(baseline, expected),
            )
        refs, sources = np.nonzero(~np.eye(len(sums), dtype=bool))
        return self._findings(
            sources, False, self._names.take(refs), sums[refs, sources]
        )

    def top_terms(self, limit: int) -> pa.Table:
        """Return each source's `limit` most overrepresented terms in this shard, relative to its language.

        The global top terms are always a subset of the per-shard results.
        """
        expected = self._language_share[self._term]
        scores = pa.table(
            {
                "source": self._source,
                "value": _chi_square_terms(self._share, expected),
                "term": self._spellings,
            }
        )
        sort_keys = [
            ("source", "ascending"),
            ("value", "descending"),
            ("term", "ascending"),
        ]
        ranked = scores.filter(self._share > expected).sort_by(sort_keys)
        sources = ranked["source"].to_numpy()
        top = ranked.filter(
            np.arange(len(sources)) - sources.searchsorted(sources) < limit
        )
        return self._findings(
            top["source"].to_numpy(), True, top["term"], top["value"].to_numpy()
        )

    def _findings(
        self,
        sources: np.ndarray,
        is_term: bool,
        items: pa.ChunkedArray,
        values: np.ndarray,
    ) -> pa.Table:
        langs, is_term_flags = (
            pa.repeat(value, len(sources)) for value in (self._lang, is_term)
        )
        return pa.table(
            [langs, self._names.take(sources), is_term_flags, items, values],
            _FINDINGS_SCHEMA,
        )


def _chi_square_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.square(observed - expected) // expected
