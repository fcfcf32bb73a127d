"""Skill co-occurrence analyses: pair affinity, frequent itemsets, role similarity and learning paths."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from vacancylake.concurrency import run_concurrently
from vacancylake.functions.numbers import share
from vacancylake.marts.demand import Demand
from vacancylake.marts.population import (
    COHORT_KEYS,
    get_active_vacancies,
    join_skill_links,
    with_role_and_skill_names,
    with_role_names,
    with_skill_names,
)
from vacancylake.operators.itemsets import (
    count_cooccurrences,
    frequent_itemsets,
    build_weighted_baskets,
)
from vacancylake.sources.scratch import ScratchSpace, materialize
from vacancylake.sources.tables import StoreTables, create_small_table
from vacancylake.vocabulary import ENTRY_LEVELS


def pair_affinity(tables: StoreTables) -> DataFrame:
    """Compute the co-occurrence count and lift of each skill pair per role."""
    baskets = build_weighted_baskets(
        join_skill_links(get_active_vacancies(tables), tables),
        "vacancy_id",
        "skill_id",
        ["role_id"],
    )
    skill_count = F.max(when(col("first") == col("second"), col("together")))
    pairs = count_cooccurrences(baskets, ["role_id"])
    for side in ("first", "second"):
        slugs = tables.skills.select(col("id").alias(side), "skill_slug")
        skill_stats = struct(
            "skill_slug",
            skill_count.over(Window.partitionBy("role_id", side)).alias("count"),
        )
        pairs = (
            pairs.join(slugs, side)
            .withColumn(f"{side}_skill", skill_stats)
            .drop("skill_slug")
        )

    skill_a = least("first_skill", "second_skill")
    skill_b = greatest("first_skill", "second_skill")
    count_product = skill_a["count"].cast("double") * skill_b["count"]
    pair_stats = pairs.filter(col("first") != col("second")).join(
        Demand.of(tables).sizes(["role_id"]), "role_id"
    )
    return with_role_names(pair_stats, tables).select(
        "role_code",
        skill_a["skill_slug"].alias("skill_a"),
        skill_b["skill_slug"].alias("skill_b"),
        "together",
        skill_a["count"].alias("count_a"),
        skill_b["count"].alias("count_b"),
        (col("together").cast("double") * col("group_size") / count_product).alias(
            "lift"
        ),
    )


def role_similarity(tables: StoreTables) -> DataFrame:
    """Compute skill profile cosine similarity and the largest skill gap for each role pair and seniority level.

    Profiles are aggregated to one row per role and level before the self-join.
    """
    profiles = (
        with_role_and_skill_names(Demand.of(tables).shares(COHORT_KEYS), tables)
        .groupBy(
            "seniority_level",
            "role_code",
            col("group_size").cast("decimal(18,0)").alias("size"),
        )
        .agg(
            map_from_entries(collect_list(struct("skill_slug", "vacancy_count"))).alias(
                "counts"
            ),
            sqrt(F.sum(F.pow("vacancy_count", 2))).alias("norm"),
        )
        .select(
            "seniority_level",
            struct("role_code", "size", "counts", "norm").alias("profile"),
        )
    )
    role_pair_skills = (
        profiles.toDF("seniority_level", "origin")
        .join(profiles.toDF("seniority_level", "goal"), "seniority_level")
        .filter(col("origin.role_code") != col("goal.role_code"))
        .select("*", explode("goal.counts").alias("skill_slug", "wanted"))
        .withColumn("held", zeroifnull(try_element_at("origin.counts", "skill_slug")))
    )
    # Cross-multiply instead of dividing so that equal gaps compare exactly equal.
    gap = col("wanted") * col("origin.size") - col("held") * col("goal.size")
    dot_product = F.sum(col("wanted").cast("double") * col("held"))
    return role_pair_skills.groupBy(
        "seniority_level",
        col("origin.role_code").alias("from_role"),
        col("goal.role_code").alias("to_role"),
    ).agg(
        (dot_product / F.max(col("origin.norm") * col("goal.norm"))).alias(
            "similarity"
        ),
        count_if(col("held") > 0).alias("common_skills"),
        min_by("skill_slug", struct(-gap, "skill_slug")).alias("gap_skill"),
    )


def find_frequent_itemsets(
    tables: StoreTables, min_vacancies: int = 10, min_percent: int = 1
) -> DataFrame:
    """Find sets of two or more skills whose support in active vacancies meets the count and percentage thresholds."""
    spark = tables.vacancies.sparkSession
    vacancies = get_active_vacancies(tables)
    with ScratchSpace(spark) as scratch:
        baskets = build_weighted_baskets(
            join_skill_links(vacancies, tables), "vacancy_id", "skill_id"
        )
        results = run_concurrently(
            spark, {"baskets": partial(scratch.keep, baskets), "total": vacancies.count}
        )
        min_support = max(min_vacancies, -(-results["total"] * min_percent // 100))
        itemsets = materialize(
            frequent_itemsets(results["baskets"], min_support, scratch.keep),
            "skill-sets",
        )
    items = with_skill_names(
        itemsets.filter(size("itemset") > 1).withColumn("skill_id", explode("itemset")),
        tables,
    )
    return (
        items.groupBy("itemset", "support")
        .agg(array_join(sort_array(collect_list("skill_slug")), ",").alias("skill_set"))
        .select(
            "skill_set",
            size("itemset").alias("set_size"),
            col("support").alias("vacancy_count"),
            share("support", lit(results["total"])).alias("vacancy_share"),
        )
    )


def learning_path(tables: StoreTables, max_steps: int = 10) -> DataFrame:
    """Build a skill learning path per role by greedily maximizing coverage of entry-level vacancies.

    Each step runs one aggregation over the distinct sets of required skills for all roles at once,
    and collects one row per role to the driver.
    """
    spark = tables.vacancies.sparkSession
    entry_level = get_active_vacancies(tables).filter(
        col("seniority_level").isin(*ENTRY_LEVELS)
    )
    required = with_skill_names(
        join_skill_links(entry_level, tables).filter("is_required"), tables
    )
    baskets = materialize(
        build_weighted_baskets(required, "vacancy_id", "skill_slug", ["role_id"]),
        "requirements",
    )

    selected_skills: dict[int, list[str]] = defaultdict(list)
    path_rows = []
    for step_no in range(1, max_steps + 1):
        next_skills = _best_next_skills(baskets, selected_skills)
        if not next_skills:
            break
        for role_id, (slug, gain) in next_skills:
            selected_skills[role_id].append(slug)
            path_rows.append((role_id, step_no, slug, gain))

    path = create_small_table(
        spark,
        path_rows,
        "role_id bigint, step_no int, skill_slug string, newly_reached bigint",
    )
    totals = baskets.groupBy("role_id").agg(F.sum("weight").alias("size"))
    covered = F.sum("newly_reached").over(
        Window.partitionBy("role_id").orderBy("step_no")
    )
    coverage = path.join(totals, "role_id").withColumns(
        {"reached": covered, "reached_share": share(covered, "size")}
    )
    return with_role_names(coverage, tables).select(
        "role_code",
        "step_no",
        "skill_slug",
        "newly_reached",
        "reached",
        "reached_share",
    )


def _best_next_skills(
    baskets: DataFrame, selected_skills: dict[int, list[str]]
) -> list[Row]:
    """Select the skill with the largest coverage gain per role, breaking ties by demand and then by slug."""
    selected_exprs = [
        when(col("role_id") == role_id, lit(slugs))
        for role_id, slugs in selected_skills.items()
    ]
    missing_skills = baskets.withColumn(
        "lacking", array_except("items", coalesce(*selected_exprs, array()))
    )
    candidates = (
        missing_skills.withColumn("skill_slug", explode("lacking"))
        .groupBy("role_id", "skill_slug")
        .agg(
            F.sum(when(size("lacking") == 1, col("weight")).otherwise(0)).alias("gain"),
            F.sum("weight").alias("required"),
        )
    )
    sort_key = struct(-col("gain"), -col("required"), "skill_slug")
    return (
        candidates.groupBy("role_id")
        .agg(min_by(struct("skill_slug", "gain"), sort_key))
        .collect()
    )
