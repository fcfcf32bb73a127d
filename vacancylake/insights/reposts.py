"""Clustering of duplicate postings of the same job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    size,
    struct,
    when,
)

from vacancylake.functions.documents import digest
from vacancylake.marts.population import employer
from vacancylake.operators.components import connected_components
from vacancylake.operators.groups import with_group_totals
from vacancylake.sources.scratch import ScratchSpace, materialize


def cluster_reposts(vacancies: DataFrame) -> DataFrame:
    """Cluster vacancies into connected components linked by the same URL, or the same description and employer.

    Texts are hashed with SHA-256 during the scan. Vacancies that share a digest are linked to the one
    with the lowest ID rather than pairwise, so there are at most two edges per vacancy.
    """
    digests = array(
        when(col("vacancy_url") != "", digest("vacancy_url")),
        when(col("description_text") != "", digest("description_text", employer())),
    )
    nodes = vacancies.select(
        col("id").alias("node"), "source_name", "collected_at", digests.alias("marks")
    )
    nodes = materialize(nodes, "reposts")
    node_digests = nodes.select("node", explode("marks").alias("mark")).filter(
        col("mark").isNotNull()
    )
    edges = with_group_totals(
        node_digests, ["mark"], "node", neighbour=(F.min("node"), F.min)
    )
    with ScratchSpace(vacancies.sparkSession) as scratch:
        components = materialize(
            connected_components(edges, scratch.keep), "repost-components"
        )

    members = nodes.join(components, "node", "left").select(
        col("node").alias("vacancy_id"),
        coalesce("component", "node").alias("cluster_id"),
        "source_name",
        "collected_at",
    )
    clustered = with_group_totals(
        members,
        ["cluster_id"],
        "vacancy_id",
        cluster_size=(count("*"), F.sum),
        sources=(collect_set("source_name"), collect_set),
        newest=(F.max(struct("collected_at", "vacancy_id")), F.max),
    )
    return clustered.select(
        "vacancy_id",
        "cluster_id",
        "cluster_size",
        size(array_distinct(flatten("sources"))).cast("bigint").alias("source_count"),
        (col("newest.vacancy_id") == col("vacancy_id")).alias("is_newest"),
    )
