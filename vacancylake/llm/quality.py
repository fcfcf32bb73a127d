"""Classifies text as fluent or low quality by its perplexity under a language model trained on trusted text.

Perplexity is biased low on training data, so part of the trusted text is held out and its per-language perplexity
quantiles set the thresholds. A mean over few words is noisy, so each length *band* has its own threshold, calibrated
on held-out passages of the band's minimum length.

Perplexity depends more on word rarity than on word order, so a text must also have a context gain
comparable to that of the held-out texts.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    grouping,
    least,
    lit,
    map_from_entries,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from vacancylake.llm.corpus import count_up_to, unused_column_name, row_digest
from vacancylake.llm.joins import look_up
from vacancylake.llm.kneser_ney import LanguageModel, train
from vacancylake.llm.perplexity import perplexities
from vacancylake.llm.word_tokens import split_words_column
from vacancylake.session import configured
from vacancylake.sources.scratch import ScratchSpace, materialize

# The minimum word count of each band. A held-out text is scored on one passage per band, and also in full.
LENGTH_BANDS = (1, 3, 6, 12, 24, 48)
_FULL_TEXT_BAND = len(LENGTH_BANDS)

_MAX_BROADCAST_IDS = 2_000_000
_RANK_ACCURACY = 100_000

# Compress the passages, which share disk space with the model and one scoring wave's shuffle data.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class QualityOptions:
    """Training and calibration settings. Each language and band's threshold is the `quantile` of held-out perplexities.

    One in `hold_out_every` trusted texts is held out, with duplicates in the same split. Quantiles use all held-out
    texts, with a relative rank error of 1 in 100,000. A language with fewer than `min_held_out` of them in a band falls
    back to the quantile over all languages, and a band with too few overall falls back to the next shorter band.

    An n-gram model of the given `order` is trained on all remaining distinct texts. There is no sampling unless
    `max_training_bytes` is set for a quick trial, which takes a hash-based sample of about that many bytes.

    A language's minimum context gain is the `gain_quantile` of all held-out gains, capped at half of its own median: a
    text closer to that median than to 0 (random order) is considered well ordered. The estimate is unreliable for
    short texts, so the minimum is lowered by `gain_leeway` divided by the square root of the text's token count.

    A repeated phrase is at least as probable as prose, so perplexity cannot detect it. `max_repeat_share`
    therefore caps the fraction of a text's tokens that are repeats; see `perplexities`.
    """

    order: int = 3
    max_training_bytes: int | None = None
    hold_out_every: int = 5
    min_held_out: int = 20
    quantile: float = 0.999
    gain_quantile: float = 0.05
    gain_leeway: float = 2.0
    max_repeat_share: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A language model, `entropies` and `least_gain` thresholds per language (`key`), and defaults for other languages.

    The entropies are the logs of the perplexity thresholds, indexed by band.
    """

    language_model: LanguageModel
    limits: DataFrame
    default_entropies: list[float | None]
    default_least_gain: float | None
    options: QualityOptions


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` has a minimum `quality` of 1 in `labels`, ignoring null labels."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = materialize(
        min_quality.filter(col("quality") == 1).select("doc_id"), "trusted-ids"
    )
    return documents.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def fit(
    trusted: DataFrame,
    options: QualityOptions = QualityOptions(),
    text: str = "text",
    lang: str = "lang",
) -> QualityModel:
    """Train on the trusted texts and calibrate thresholds on the held-out split. Null counts as its own language."""
    texts = trusted.select(xxhash64(text), col(lang).cast("string"), text).toDF(
        "key", "lang", "text"
    )
    is_held_out = pmod("key", lit(options.hold_out_every)) == 0
    model = train(
        _select_training_texts(texts.filter(~is_held_out), options.max_training_bytes),
        options.order,
    )
    with ScratchSpace(trusted.sparkSession) as scratch:
        with configured(trusted.sparkSession, _ZSTD_PARQUET_CONF):
            passages = scratch.keep(_sample_passages(texts.filter(is_held_out)))
        scores = (
            passages.drop("text").distinct().join(perplexities(model, passages), "key")
        )
        quantiles = materialize(
            _compute_band_quantiles(scores, options), "perplexity-limits"
        )

    pooled = {row.band: row for row in quantiles.filter("is_pooled").collect()}
    band_stats = accumulate(
        map(pooled.get, range(len(LENGTH_BANDS))),
        lambda previous, current: current or previous,
    )
    full_text_stats = pooled.get(_FULL_TEXT_BAND)
    half_gain = F.max(when(col("band") == _FULL_TEXT_BAND, col("half_gain")))
    language_limits = quantiles.filter(~col("is_pooled")).groupBy(
        col("lang").alias("key")
    )
    language_limits = language_limits.agg(
        map_from_entries(collect_list(struct("band", "entropy"))).alias("entropies"),
        when(
            half_gain.isNotNull(),
            least(half_gain, lit(full_text_stats and full_text_stats.low_gain)),
        ).alias("least_gain"),
    )
    defaults = [row and row.entropy for row in band_stats], full_text_stats and min(
        full_text_stats.low_gain, full_text_stats.half_gain
    )
    return QualityModel(model, language_limits, *defaults, options)


def classify(
    documents: DataFrame, model: QualityModel, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Score each full text, adding `perplexity`, `context_gain`, `repeat_share` and a `keep` flag.

    `perplexity_limit` and `least_context_gain` are the inclusive thresholds applied to the text. A very long
    word, such as a text without spaces, may make the perplexity infinite. A null or blank text has null
    metrics and is not kept. If too few trusted texts were held out, only the repeat threshold applies.
    Duplicate rows are preserved with identical results, and empty input gives empty output.
    The six new columns overwrite existing columns of the same name; all others pass through.
    """
    key_col, score_col, limits_col = (
        unused_column_name(documents, name) for name in ("key", "score", "language")
    )
    keyed = documents.withColumn(key_col, row_digest(documents))
    scores = perplexities(
        model.language_model, keyed.select(key_col, text).toDF("key", "text")
    )
    metric_cols = ["entropy", "n_tokens", "repeat_share", "context_gain"]
    scores = scores.select("key", struct(*metric_cols)).toDF(key_col, score_col)

    entropy, num_tokens, repeat_share, gain = (
        col(score_col)[name] for name in metric_cols
    )
    options = model.options
    band = count_up_to(lit(list(LENGTH_BANDS)), num_tokens - 1) - 1
    defaults = lit(model.default_entropies).cast("array<double>")
    max_entropy = coalesce(
        try_element_at(col(limits_col)["entropies"], band), get(defaults, band)
    )
    min_gain = coalesce(col(limits_col)["least_gain"], lit(model.default_least_gain))
    # Skip the gain check if even trusted texts show no context gain, since the model cannot assess word order.
    min_gain = when(min_gain > 0, min_gain - options.gain_leeway / sqrt(num_tokens))
    is_low_quality = (
        (entropy > max_entropy)
        | (gain < min_gain)
        | (repeat_share > options.max_repeat_share)
    )
    output_columns = {
        "perplexity": exp(entropy),
        "perplexity_limit": when(entropy.isNotNull(), exp(max_entropy)),
        "context_gain": gain,
        "least_context_gain": min_gain,
        "repeat_share": repeat_share,
        "keep": coalesce(~is_low_quality, entropy.isNotNull()),
    }
    scored = look_up(keyed, col(lang).cast("string"), model.limits, limits_col).join(
        scores, key_col, "left"
    )
    return scored.withColumns(output_columns).drop(key_col, score_col, limits_col)


def _select_training_texts(texts: DataFrame, max_bytes: int | None) -> DataFrame:
    """Deduplicate the texts, optionally sampling about `max_bytes` by hash so that duplicates are sampled together."""
    if max_bytes is not None:
        sizes = texts.groupBy("key").agg(F.max(octet_length("text")).alias("size"))
        sample_fraction = max_bytes / (sizes.agg(F.sum("size")).first()[0] or 1)
        texts = texts.filter(xxhash64("key") / 2.0**64 + 0.5 <= sample_fraction)
    return texts.select("text").distinct()


def _sample_passages(texts: DataFrame) -> DataFrame:
    """Return each full text and, for each `band` it is long enough for, a minimum-length passage at a hashed offset."""
    words = col("words")
    length = col("length")
    key = xxhash64("key", "band")
    passage = F.slice(
        words, pmod(key, size(words) - length + 1).cast("int") + 1, length
    )
    return (
        texts.withColumn("words", split_words_column("text"))
        .select(
            "*",
            posexplode(array_append(lit(list(LENGTH_BANDS)), size(words))).alias(
                "band", "length"
            ),
        )
        .filter(size(words) >= length)
        .select(
            key.alias("key"), "lang", "band", array_join(passage, " ").alias("text")
        )
    )


def _compute_band_quantiles(scores: DataFrame, options: QualityOptions) -> DataFrame:
    """Compute quantiles for each band with enough passages, per language and across all languages (`is_pooled`)."""
    return (
        scores.groupingSets([["band", "lang"], ["band"]], "band", "lang")
        .agg(
            percentile_approx("entropy", options.quantile, _RANK_ACCURACY).alias(
                "entropy"
            ),
            percentile_approx(
                "context_gain", options.gain_quantile, _RANK_ACCURACY
            ).alias("low_gain"),
            (percentile_approx("context_gain", 0.5, _RANK_ACCURACY) / 2).alias(
                "half_gain"
            ),
            count("*").alias("passages"),
            (grouping("lang") == 1).alias("is_pooled"),
        )
        .filter(col("passages") >= options.min_held_out)
    )
