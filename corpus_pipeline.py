"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See the individual stages for how nulls, ties and duplicate
rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, octet_length, struct

from vacancylake.functions.columns import with_pushdown_barrier
from vacancylake.llm import boilerplate, mixing, pieces, quality, simhash
from vacancylake.llm.corpus import WHITE_SPACE, read_corpus_table, word_count
from vacancylake.llm.queries import SOURCE_WEIGHTS
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts using a model trained on the documents labelled good in `sf_dir`."""
    documents, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit(quality.filter_trusted_documents(documents, labels))
    return (
        quality.classify(_wrap_in_struct(docs), model, "doc.text", "doc.lang")
        .filter("keep")
        .select("doc.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute `n_chars`. Drop a row only if it was all boilerplate."""
    cleaned = boilerplate.drop_boilerplate(
        _wrap_in_struct(docs).withColumn("text", col("doc.text")), col("doc.source")
    )
    text = col("text")
    should_keep = (btrim(text, lit(WHITE_SPACE)) != "") | text.eqNullSafe(
        col("doc.text")
    )
    doc = (
        col("doc")
        .withField("text", text)
        .withField("n_chars", length(text).cast("bigint"))
    )
    filtered = cleaned.select("doc", with_pushdown_barrier(text).alias("text")).filter(
        should_keep
    )
    return filtered.select(doc.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, preserving ids, to match source weights that cycle through 1, 2, 3 (null source last)."""
    size = word_count("doc.text")
    weight = mixing.cycling_weights(*SOURCE_WEIGHTS)
    preference = mixing.length_preference(octet_length("doc.text"))
    mix_plan = mixing.plan_mix(
        _wrap_in_struct(docs),
        size,
        weight,
        preference,
        source="doc.source",
        doc_id="doc.doc_id",
    )
    return mixing.repeat_copies(mix_plan).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `is_lossless`, which are null when the text is null."""
    return pieces.encode(docs, pieces.load_model(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory."""
    docs = spread(read_corpus_table(spark, sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-mix")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select(struct("*").alias("doc"))
