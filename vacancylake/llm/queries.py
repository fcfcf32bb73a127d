"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    try_sum,
    when,
    xxhash64,
)

from vacancylake.llm import (
    boilerplate,
    clustering,
    divergence,
    jaccard,
    mixing,
    neighbours,
    pieces,
    quality,
    sharding,
    simhash,
)
from vacancylake.llm.corpus import read_corpus_table, word_count
from vacancylake.sources.scratch import materialize
from vacancylake.sources.tables import spread

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_SAMPLE_INTERVAL = 100


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size. Identical texts share a shard, as do null texts."""
    content = coalesce("text", lit("")).cast("binary")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content) + 1).cast("bigint").alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_sizes, "sizes"), SHARDS, col("size"), group=col("text_hash")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    documents = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pieces.encode(documents, pieces.load_model(spark)).drop("text")


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are repeated across many pages of the same site (`source`)."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return boilerplate.drop_boilerplate(documents, host=col("source"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of each id divisible by 100, with the distance as `score`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    matches = neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )
    return matches.withColumnRenamed("distance", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = simhash.find_near_duplicate_groups(documents)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    word_counts = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size")),
        "word-counts",
    )
    size = col("size")
    plan = mixing.plan_mix(
        word_counts,
        size,
        mixing.cycling_weights(*SOURCE_WEIGHTS),
        mixing.length_preference(size),
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size * col("copies")).alias("taken"),
        "copies",
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on trusted documents, and flag whether to keep it."""
    documents = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    model = quality.fit(
        quality.filter_trusted_documents(
            documents, read_corpus_table(spark, data_dir, "labels")
        )
    )
    return quality.classify(documents, model).drop("text")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its connected component (Jaccard >= 0.8)."""
    return jaccard.similarity_groups(
        spread(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources in its language, and its 200 most distinctive terms."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    audit = divergence.audit_sources(spread(documents))

    def to_report_rows(df: DataFrame, part: str, item_col: str) -> DataFrame:
        return df.select(
            "lang",
            "source",
            lit(part).alias("part"),
            col(item_col).alias("item"),
            "value",
            "rank",
        )

    return to_report_rows(audit.pairs, "pair", "other_source").union(
        to_report_rows(audit.terms, "term", "term")
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters after ten iterations, adding inertias and a centroid digest.

    Inertia is the sum of squared distances, per cluster or over all vectors. It is null on 64-bit overflow.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    centroids = clustering.fit_centroids(embeddings)
    assignments = materialize(
        clustering.assign_clusters(embeddings, centroids), "clusters"
    )
    inertia = when(count("distance") == count("*"), try_sum("distance"))
    inertias = dict(assignments.rollup("cluster").agg(inertia).collect())
    cluster_inertias = lit(
        [inertias.get(cluster) for cluster in range(len(centroids))]
    ).cast("array<bigint>")
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return assignments.select(
        "*",
        get(cluster_inertias, "cluster").alias("cluster_inertia"),
        lit(inertias.get(None)).cast("bigint").alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
