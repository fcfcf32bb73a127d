"""Removal of boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Frequency is computed per host, so a line that is boilerplate on one site is kept where another quotes it.
Only line hashes are counted. The number of boilerplate lines per host is bounded by its mean lines per
page divided by `max_ratio`, regardless of page count. The hashes therefore fit in one sorted array, and
each page is filtered within its row instead of being exploded and reaggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    xxhash64,
    zeroifnull,
)

from vacancylake.functions.columns import let
from vacancylake.llm.corpus import WHITE_SPACE, count_up_to, unused_column_name
from vacancylake.llm.joins import look_up
from vacancylake.sources.scratch import ScratchSpace, materialize


def get_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate(
    pages: DataFrame, host: Column, max_ratio: float = 0.005, text_col: str = "text"
) -> DataFrame:
    """Remove each host's boilerplate lines from `text_col` and add a `lines_dropped` count.

    A line is boilerplate if it appears on more than one page and on more than `max_ratio` of its host's pages.
    Pages with the same set of lines are deduplicated before counting, so duplicate pages do not turn their
    content into boilerplate. Lines are split on line feeds and trimmed for comparison. Blank lines are kept,
    and retained lines keep their original order and content.

    All input rows are returned, including duplicates; a page containing only boilerplate becomes empty.
    Null text counts as a page with no lines and stays null. Null hosts form their own group. Empty input gives
    an empty result. An existing `lines_dropped` column is overwritten, and other columns pass through.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site_col = unused_column_name(pages, "site")
    content_col = unused_column_name(pages, "kept")
    lines = split(text_col, "\n")
    boilerplate = col(site_col)["lines"]

    def is_content(digest: Column) -> Column:
        return ~get(boilerplate, count_up_to(boilerplate, digest) - 1).eqNullSafe(
            digest
        )

    return (
        look_up(
            pages,
            host,
            _find_boilerplate_by_host(pages, host, lines, max_ratio),
            site_col,
        )
        .withColumn(
            content_col,
            F.filter(lines, lambda line: let(_line_digest(line), is_content)),
        )
        .withColumn(
            "lines_dropped", zeroifnull(size(lines) - size(content_col)).cast("bigint")
        )
        .withColumn(text_col, array_join(content_col, "\n"))
        .drop(site_col, content_col)
    )


def _line_digest(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _find_boilerplate_by_host(
    pages: DataFrame, host: Column, lines: Column, max_ratio: float
) -> DataFrame:
    """Return a lookup table from host (`key`) to the sorted hashes of its boilerplate lines (`lines`)."""
    digests = array_except(transform(lines, _line_digest), array(_line_digest(lit(""))))
    hashed_pages = pages.select(
        host.alias("key"), coalesce(sort_array(digests), array()).alias("lines")
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        distinct_pages = scratch.keep(hashed_pages.distinct())
        line_counts = (
            distinct_pages.select("key", explode("lines").alias("line"))
            .groupBy("key", "line")
            .count()
        )
        repeated, totals = scratch.keep_all(
            line_counts.filter(col("count") > 1), distinct_pages.groupBy("key").count()
        )
        frequent_lines = look_up(repeated, col("key"), totals, "host").filter(
            col("count") / col("host.count") > max_ratio
        )
        boilerplate_by_host = frequent_lines.groupBy("key").agg(
            sort_array(collect_list("line")).alias("lines")
        )
        return materialize(boilerplate_by_host, "boilerplate")
