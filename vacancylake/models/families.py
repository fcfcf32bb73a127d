"""Job families: k-means clusters of vacancies by skill set, regardless of title."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from vacancylake.marts.population import get_active_vacancies, join_skill_links
from vacancylake.sources.scratch import ScratchSpace
from vacancylake.sources.tables import StoreTables
from vacancylake.sources.versioned import Replace, VersionedTables

_PROFILES_PER_TASK = 50_000


def cluster_vacancies(
    tables: StoreTables, output: VersionedTables, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return the cluster and squared distance to its centroid for each active vacancy with skills.

    Publishes `cluster_members`, and `cluster_profiles` with each cluster's size and skill shares.
    """
    links_by_vacancy = join_skill_links(get_active_vacancies(tables), tables).groupBy(
        "vacancy_id"
    )
    with ScratchSpace(output.spark) as scratch:
        vacancies = scratch.keep(
            links_by_vacancy.agg(sort_array(collect_set("skill_id")).alias("skill_ids"))
        )
        staged = output.prepare(
            output.current(),
            {
                "cluster_members": Replace(
                    _assign_clusters(vacancies, num_clusters, seed)
                )
            },
        )

    members = staged.read("cluster_members")
    cluster_sizes = members.groupBy("cluster_no").agg(count("*").alias("cluster_size"))
    profiles = (
        members.select("cluster_no", explode("skill_ids").alias("skill_id"))
        .groupBy("cluster_no", "skill_id")
        .agg(count("*").alias("vacancy_count"))
        .join(cluster_sizes, "cluster_no")
        .withColumn("skill_share", col("vacancy_count") / col("cluster_size"))
    )
    published = output.commit(
        output.prepare(staged, {"cluster_profiles": Replace(profiles)})
    )

    profiles_by_cluster = published.read("cluster_profiles").groupBy("cluster_no")
    centroids = profiles_by_cluster.agg(
        map_from_entries(collect_list(struct("skill_id", "skill_share"))).alias("mean"),
        F.sum(F.pow("skill_share", 2)).alias("squared_norm"),
    )
    centroid = col("mean")
    squared_distance = aggregate(
        "skill_ids",
        col("squared_norm"),
        lambda acc, skill_id: acc + 1 - 2 * centroid[skill_id],
    )
    members = published.read("cluster_members")
    return members.join(centroids, "cluster_no").select(
        "vacancy_id",
        size("skill_ids").cast("bigint").alias("skill_count"),
        "cluster_no",
        greatest(squared_distance, lit(0.0)).alias("squared_distance"),
    )


def _assign_clusters(vacancies: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add `cluster_no` by fitting k-means on the distinct skill sets, weighted by vacancy count."""
    vocabulary = sorted(
        str(row[0])
        for row in vacancies.select(explode("skill_ids")).distinct().collect()
    )
    if not vocabulary:
        return vacancies.withColumn("cluster_no", lit(1))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tokens", outputCol="features"
    )
    tokenized = vacancies.withColumn("tokens", col("skill_ids").cast("array<string>"))

    # K-means initialization samples per partition, so reproducible results need deterministic partitioning and row order.
    skill_sets = (
        tokenized.groupBy("tokens")
        .agg(count("*").alias("weight"))
        .repartition(vacancies.count() // _PROFILES_PER_TASK + 1, "tokens")
        .sortWithinPartitions("tokens")
    )
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="weight", maxIter=30, tol=1e-2
    ).fit(vectorizer.transform(skill_sets))
    predictions = PipelineModel([vectorizer, model]).transform(tokenized)
    return predictions.select(
        *vacancies.columns, (col("prediction") + 1).alias("cluster_no")
    )
