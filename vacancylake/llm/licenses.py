"""Detect each file's licence from its own text, falling back to the nearest enclosing directory with a licence file.

File passages and templates are compared as sparse TF-IDF vectors; see `template_index`. Passages are filtered to
candidate matches in the task that reads the file, and files with identical candidates are matched only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    ltrim,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from vacancylake.llm.corpus import WHITE_SPACE, unused_column_name
from vacancylake.llm.joins import look_up
from vacancylake.llm.license_templates import FULL_TEXTS, RIGHTS_RESERVED, TEMPLATES
from vacancylake.llm.template_index import TemplateIndex, terms_of
from vacancylake.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)
LINE_OF_CODE = r"(?m)^[ \t]*+(?![#*;%]|//|/\*|--|<!--|$)"
BLANK_LINE = r"\n[ \t\r#*;%/-]*+\n"
SENTENCE_END = r"""[.!?;]["')\]]*+\s|\n"""

_SPDX_TAG = "SPDX-License-Identifier:"


@dataclass(frozen=True)
class ScanOptions:
    """Templates and similarity thresholds for licence matching.

    A passage matches a template if their cosine similarity is at least `min_cosine` and the passage contains the
    template's numbers and most of its terms. Licence files are also compared with `full_texts`. Related licences
    share most of their wording, so full-text matches must reach `min_text_cosine`.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    min_cosine: float = 0.7
    min_coverage: float = 0.7
    full_texts: Mapping[str, Sequence[str]] = field(default_factory=FULL_TEXTS.copy)
    min_text_cosine: float = 0.9

    def __post_init__(self):
        if not self.templates or not self.full_texts or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "templates, full texts and a coverage above 0 and up to 1 are needed"
            )


def scan_licenses(
    files: DataFrame,
    options: ScanOptions = ScanOptions(),
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect the licence of each file, replacing `text` with `license`, `cosine`, `origin` and `license_path`.

    A licence file, such as `LICENSE` or `COPYING.txt`, is matched on its full text or its title (first paragraph),
    whichever has the higher cosine similarity; licences it only mentions are ignored. Other files are matched on
    their leading comment block and on every paragraph, line and sentence within a line. Each passage is assigned
    its closest template, and the file is assigned the match that covers the most text. Ties are broken by licence
    identifier. "All rights reserved" often accompanies a licence grant, so it is overridden by any other match in
    the file and by a recognised inherited licence.

    `origin` is `own`, `inherited` or `none`, and `license_path` is the file the result came from. An unmatched
    licence file or SPDX-tagged file is `NOASSERTION` and does not inherit. If a directory has several licence files,
    the strongest match is used, with ties broken by path. Paths are separated by `/` and should start with the
    repository. A file with null text has no licence of its own, and one with a null path inherits none. Duplicate
    rows are kept and get identical results. Empty input returns no rows. The four output columns overwrite
    existing columns of the same name, and all other columns pass through.
    """
    notice_index = TemplateIndex(
        options.templates, options.min_cosine, options.min_coverage, exact_numbers=True
    )
    candidates_col, meta_col, match_col, parent_col = (
        unused_column_name(files, name)
        for name in ("candidates", "note", "match", "parent")
    )
    is_license_file = coalesce(col(path).rlike(LICENSE_FILE), lit(False))
    content = col(text)
    passages = when(is_license_file, _title_and_full_text_terms(content)).when(
        notice_index.may_match(content),
        F.filter(_passage_terms(content), notice_index.is_candidate),
    )
    directory = array_remove(split(regexp_extract(path, "(?s)^.*/", 0), "/"), "")
    passages_hash = sha2(to_json(struct(is_license_file, candidates_col)), 256)
    declares_license = (is_license_file | content.contains(_SPDX_TAG)).alias("states")
    metadata = struct(
        passages_hash.alias("wording"),
        is_license_file.alias("grants"),
        declares_license,
        directory.alias("directory"),
    )
    scanned = materialize(
        files.withColumn(candidates_col, passages)
        .withColumn(meta_col, metadata)
        .drop(text),
        "license-passages",
    )

    file_metadata = scanned.drop(candidates_col)
    passages_hash = col(meta_col)["wording"]
    candidates = scanned.filter(size(candidates_col) > 0).select(
        passages_hash, col(meta_col)["grants"], candidates_col
    )
    best_matches = _find_best_matches(
        candidates.toDF("key", "grants", "passages").distinct(), notice_index, options
    )
    matched = look_up(
        file_metadata, passages_hash, materialize(best_matches, "licenses"), match_col
    )

    own_match = col(match_col)
    directory = col(meta_col)["directory"]
    own_license = struct(
        (-zeroifnull(own_match["strength"])).alias("weakness"),
        col(path).alias("path"),
        coalesce(own_match["license"], lit(UNRECOGNISED)).alias("license"),
        own_match["cosine"].alias("cosine"),
    )
    grants = (
        matched.filter(col(meta_col)["grants"])
        .groupBy(directory.alias("key"))
        .agg(F.min(own_license).alias("grant"))
    )
    inherited = _find_nearest_grants(
        file_metadata.select(directory.alias("key")).distinct(),
        materialize(grants, "grants"),
    )

    is_parent_recognised = col(parent_col)["grant"]["license"] != UNRECOGNISED
    is_overridden = coalesce(
        (own_match["license"] == RIGHTS_RESERVED) & is_parent_recognised, lit(False)
    )
    has_own_license = col(meta_col)["states"] | own_match.isNotNull() & ~is_overridden
    resolved = when(has_own_license, own_license).otherwise(col(parent_col)["grant"])
    output_columns = {
        "license": resolved["license"],
        "cosine": resolved["cosine"],
        "origin": when(has_own_license, "own")
        .when(col(parent_col).isNotNull(), "inherited")
        .otherwise("none"),
        "license_path": resolved["path"],
    }
    return (
        look_up(matched, directory, inherited, parent_col)
        .withColumns(output_columns)
        .drop(meta_col, match_col, parent_col)
    )


def _title_and_full_text_terms(text: Column) -> Column:
    return transform(
        array(split(ltrim(text, lit(WHITE_SPACE)), BLANK_LINE, 2)[0], text), terms_of
    )


def _passage_terms(text: Column) -> Column:
    header = array(split(text, LINE_OF_CODE, 2)[0])
    passages = concat(
        header,
        *(split(text, delimiter) for delimiter in (BLANK_LINE, "\n", SENTENCE_END))
    )
    return transform(array_distinct(passages), terms_of)


def _find_best_matches(
    candidates: DataFrame, notice_index: TemplateIndex, options: ScanOptions
) -> DataFrame:
    """Return the `license`, `cosine` and `strength` of the best match per key, omitting unmatched keys.

    `candidates` must have the columns `key`, `grants` and `passages`.
    """
    full_text_index = TemplateIndex(
        options.full_texts,
        options.min_text_cosine,
        options.min_coverage,
        exact_numbers=False,
    )
    passages = candidates.select(
        "key", "grants", posexplode("passages").alias("pos", "terms")
    )
    matches = notice_index.matches(passages).union(
        full_text_index.matches(passages.filter("grants"))
    )
    match = struct("license", "cosine", "strength")
    closest_match = min_by(match, struct(-col("cosine"), match))
    passage_matches = matches.groupBy("key", "grants", "pos").agg(
        closest_match.alias("found")
    )
    score = when(col("grants"), col("found.cosine")).otherwise(col("found.strength"))
    sort_key = struct(
        col("found.license") == RIGHTS_RESERVED, -score, -col("found.strength"), "found"
    )
    return (
        passage_matches.groupBy("key")
        .agg(min_by("found", sort_key).alias("found"))
        .select("key", "found.*")
    )


def _find_nearest_grants(directories: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each directory's own `grant`, falling back to that of the nearest ancestor that has one."""
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), array_size("key")))
    )
    ancestors = look_up(
        depths, F.slice("key", 1, col("depth")), grants, "ancestor"
    ).filter(col("ancestor").isNotNull())
    return materialize(
        ancestors.groupBy("key").agg(max_by("ancestor.grant", "depth").alias("grant")),
        "inherited",
    )
