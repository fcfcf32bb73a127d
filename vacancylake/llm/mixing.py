"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets a guaranteed number of copies: its source's target divided by the source size,
rounded down. The remainder of the target is filled by a fixed-size sample: documents are ranked by
their random odds divided by their inclusion odds and selected in ascending order. Samples use the same
unit as the targets, so a size of 1 fixes the number of documents and word counts fix the number of words.

Only a cutoff rank per source is joined back to the documents, which avoids sorting their text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from vacancylake.llm.corpus import unused_column_name, row_digest
from vacancylake.llm.joins import look_up
from vacancylake.operators import Materializer
from vacancylake.operators.sequences import (
    with_range_segments,
    running_sum,
    with_running_aggregates,
)
from vacancylake.sources.scratch import ScratchSpace, materialize

_DRAW_BITS = 52


@dataclass(frozen=True)
class MixOptions:
    """Mixing options: `volume` is the mix size relative to the corpus, and `max_copies` caps copies per document."""

    volume: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(f"unusable options: {self}")


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a `weight` for `plan_mix` from weights keyed by source name. Unlisted sources get weight 0."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Build a `weight` for `plan_mix` that assigns `weights` round-robin to the sorted sources, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def length_preference(size: Column) -> Column:
    """Build a `preference` for `plan_mix` that slightly favours longer documents over fragments."""
    return log1p(size)


def plan_mix(
    documents: DataFrame,
    size: Column,
    weight: Column,
    preference: Column | None = None,
    options: MixOptions = MixOptions(),
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its source's `source_size` and `target`.

    `weight` is evaluated on a per-source table with the columns `source` and `source_size`. Targets
    are proportional to the weights but capped at `max_copies` times the source size, with the excess
    redistributed to other sources. Each source's output is within half a document of its target.
    `preference` multiplies a document's sampling odds; null or non-positive values rank it last.

    Null is treated as a separate source. Null or negative sizes and weights count as 0, and a source of
    size 0 contributes nothing. Random draws depend only on the seed and the id (or the whole row if the
    id is null), so results are deterministic and duplicate rows are sampled together as one larger
    document. Empty input returns no rows. The three output columns overwrite existing columns of the
    same name, and all other columns pass through.
    """
    size = greatest(size.cast("bigint"), lit(0))
    doc_hash = when(col(doc_id).isNotNull(), xxhash64(doc_id)).otherwise(
        row_digest(documents)
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(options.seed), doc_hash), 64 - _DRAW_BITS) + 0.5
    ) / 2**_DRAW_BITS
    preference = lit(1.0) if preference is None else preference.cast("double")

    with ScratchSpace(documents.sparkSession) as scratch:
        draws = scratch.keep(
            documents.select(source, size, draw, preference).toDF(
                "key", "size", "draw", "preference"
            )
        )
        sources = draws.groupBy(col("key").alias("source")).agg(
            F.sum("size").alias("source_size")
        )
        allocations = scratch.keep(_allocate_source_targets(sources, weight, options))
        cutoffs = _find_sample_cutoffs(
            look_up(draws, col("key"), allocations, "share"), scratch.keep
        )
        source_plan = allocations.join(
            cutoffs, col("key").eqNullSafe(col("source.key")), "left"
        ).drop("source")
        source_plan = materialize(source_plan, "mix")

    allocation_col = unused_column_name(documents, "share")
    allocation = col(allocation_col)
    is_sampled = coalesce(
        _pareto_rank(draw, preference, allocation) <= allocation["cutoff"], lit(False)
    )
    output_columns = {
        "source_size": allocation["source_size"],
        "target": allocation["target"],
        "copies": allocation["certain"] + is_sampled.cast("int"),
    }
    return (
        look_up(documents, col(source), source_plan, allocation_col)
        .withColumns(output_columns)
        .drop(allocation_col)
    )


def repeat_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, numbered from 1 in the `copy` column.

    An existing `copy` column is overwritten, and other columns pass through. Null `copies` is treated as 0.
    """
    selected = mix_plan.filter(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(1), col("copies"))))


def _allocate_source_targets(
    sources: DataFrame, weight: Column, options: MixOptions
) -> DataFrame:
    """Compute the `target`, guaranteed copies per document (`certain`) and `sample_size` for each source (`key`).

    Uses water-filling: sources reach capacity in order of size per unit weight. For each source, assuming
    all earlier sources are at capacity gives a candidate level, the target per unit weight for the
    remaining sources. The actual level is the maximum of these candidates.
    """
    size = col("source_size")
    capacity = col("source_size") * options.max_copies
    window = Window.orderBy(try_divide(size, "weight").asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_capacity = zeroifnull(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "level",
            try_divide(
                F.sum(size).over(full_window) * options.volume - preceding_capacity,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            least(
                capacity, col("weight") * zeroifnull(F.max("level").over(full_window))
            ),
        )
        .withColumn(
            "certain", zeroifnull(floor(try_divide("target", size))).cast("int")
        )
        .withColumn("sample_size", col("target") - col("certain") * size)
        .select(
            col("source").alias("key"),
            "source_size",
            "target",
            "certain",
            "sample_size",
        )
    )


def _pareto_rank(draw: Column, preference: Column, allocation: Column) -> Column:
    """Return the Pareto sort key: random odds divided by inclusion odds, with the draw as a tiebreaker."""
    odds = preference * try_divide(
        allocation["sample_size"], allocation["source_size"] - allocation["sample_size"]
    )
    ratio = when(odds > 0, draw / (1 - draw) / odds).otherwise(float("inf"))
    return struct(ratio.alias("ratio"), draw.alias("draw"))


def _find_sample_cutoffs(draws: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the cutoff per `source`: the rank of the last document that brings the sample closer to its target size."""
    rank = _pareto_rank(col("draw"), col("preference"), col("share"))
    ranked = (
        draws.filter(col("share.sample_size") > 0)
        .groupBy(
            struct("key").alias("source"),
            rank.alias("rank"),
            col("share.sample_size").alias("wanted"),
        )
        .agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_aggregates(
        with_range_segments(ranked, ["source", "rank"], materializer),
        ["source"],
        ["rank"],
        ahead=running_sum(col("size")),
    )
    sampled = running_totals.filter(col("ahead") + col("size") / 2 < col("wanted"))
    return sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
