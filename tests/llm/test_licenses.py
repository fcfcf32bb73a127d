"""Test license detection on a synthetic repository."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import prose
from tests.tables import rows_of
from vacancylake.llm import licenses
from vacancylake.llm.license_templates import FULL_TEXTS, RIGHTS_RESERVED, TEMPLATES
from vacancylake.llm.licenses import ScanOptions, scan_licenses
from vacancylake.sources.tables import create_small_table

FILES_SCHEMA = "path string, text string"


def format_license_text(license_id, prefix=""):
    text = f"Copyright 2020 Example Works. {TEMPLATES[license_id][-1]}"
    return (
        textwrap.fill(text, 50, initial_indent=prefix, subsequent_indent=prefix) + "\n"
    )


# Each entry is (path, text, expected license, expected origin, expected license_path).
TREE = [
    ("r/LICENSE", format_license_text("MIT"), "MIT", "own", "r/LICENSE"),
    ("r/main.py", "print(1)", "MIT", "inherited", "r/LICENSE"),
    ("r/main.py", "print(1)", "MIT", "inherited", "r/LICENSE"),
    ("r/a/b/c/deep.py", None, "MIT", "inherited", "r/LICENSE"),
    ("r/license.py", "", "MIT", "inherited", "r/LICENSE"),
    (
        "r/own.py",
        format_license_text("Apache-2.0", "# ") + prose(1, 900),
        "Apache-2.0",
        "own",
        "r/own.py",
    ),
    (
        "r/own.c",
        f"/*\n{format_license_text('GPL-2.0', ' * ')} */\nint x;",
        "GPL-2.0",
        "own",
        "r/own.c",
    ),
    (
        "r/lib/COPYING",
        "All rights reserved.\n\n" + format_license_text("BSD-3-Clause"),
        "BSD-3-Clause",
        "own",
        "r/lib/COPYING",
    ),
    (
        "r/lib/LICENSE-MIT",
        "Released under the MIT License.",
        "MIT",
        "own",
        "r/lib/LICENSE-MIT",
    ),
    ("r/lib//x/y.py", prose(2), "BSD-3-Clause", "inherited", "r/lib/COPYING"),
    (
        "r/library/z.py",
        "Mit.\nThe license under which we work.",
        "MIT",
        "inherited",
        "r/LICENSE",
    ),
    (
        "r/odd/Licence.txt",
        "Do as you please on Tuesdays.",
        "NOASSERTION",
        "own",
        "r/odd/Licence.txt",
    ),
    ("r/odd/t.py", "", "NOASSERTION", "inherited", "r/odd/Licence.txt"),
    (
        "s/two.txt",
        format_license_text("BSD-2-Clause").upper(),
        "BSD-2-Clause",
        "own",
        "s/two.txt",
    ),
    (
        "s/end.txt",
        prose(3, 60_000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        "s/end.txt",
    ),
    ("s/by.txt", "Licensed under CC BY 4.0", "CC-BY-4.0", "own", "s/by.txt"),
    ("s/by.txt", "Licensed under CC BY 4.0", "CC-BY-4.0", "own", "s/by.txt"),
    ("s/free.txt", prose(4), None, "none", None),
    (None, "All rights reserved.", "LicenseRef-Proprietary", "own", None),
    (None, None, None, "none", None),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_inline_notice_overrides_nearest_license_file(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    files_df = create_small_table(
        spark,
        [(n, *file[:2]) for n, file in enumerate(TREE)],
        f"note int, {FILES_SCHEMA}",
    )
    actual = rows_of(
        scan_licenses(files_df.withColumn("license", lit(0))).orderBy("note")
    )
    assert [(row["license"], row["origin"], row["license_path"]) for row in actual] == [
        file[2:] for file in TREE
    ]


def test_detects_notice_in_multi_sentence_line(spark):
    # The headers and copyright holders are fictional test data.
    headers = {
        "Copyright 2020 Acme. Released under the MIT License.": "MIT",
        "/* (c) 2019 Acme, Inc. Licensed under the Apache License, Version 2.0. Ask Jo Doe first. */": "Apache-2.0",
        "x = 1\n# Photo 2021 Jo Doe (Acme Ltd.) Licensed under CC BY-NC 4.0; thanks to Kim!": "CC-BY-NC-4.0",
        "Copyright 2020 Acme. All rights reserved. Released under the MIT License.": "MIT",
        "Copyright 2020 Acme Widgets. All rights reserved.": "LicenseRef-Proprietary",
        "Copyright 2020 Acme. Jo studied at MIT. The license was released.": None,
    }
    result_df = scan_licenses(
        create_small_table(
            spark, [(str(n), text) for n, text in enumerate(headers)], FILES_SCHEMA
        )
    )
    assert [row.license for row in result_df.orderBy("path").collect()] == list(
        headers.values()
    )


def test_detects_spdx_tags_license_variants_and_full_texts(spark):
    # The files and copyright holders are fictional test data.
    bsd_header = "// Copyright 2020 Acme. All rights reserved.\n// Use of this code is governed by a BSD-style license."
    agpl_text = (
        FULL_TEXTS["GPL-3.0"][0]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
        .replace("29 June", "19 November")
    )
    custom_license = f"The Acme Licence\n\n{prose(5)}\nAll rights reserved.\nGNU General Public License, version 2"
    files = {
        "r/LICENSE": (format_license_text("BSD-3-Clause"), "BSD-3-Clause"),
        "r/tagged.c": ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0"),
        "r/later.c": ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", "LGPL-2.1"),
        "r/rare.c": ("// SPDX-License-Identifier: EUPL-1.2", "NOASSERTION"),
        "r/governed.go": (bsd_header, "BSD-3-Clause"),
        "s/sa.md": ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        "s/nd.md": ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        "s/v3.md": ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        "s/short.md": ("Released under the GNU GPLv2.", "GPL-2.0"),
        "s/old.md": ("Licensed under the Apache License, Version 1.1", None),
        "affero/COPYING": (agpl_text, "AGPL-3.0"),
        "own/LICENSE": (custom_license, "NOASSERTION"),
        "mit/LICENSE": (
            f"MIT License\n\nCopyright (c) 2020 Acme\n\n{TEMPLATES['MIT'][-2]}",
            "MIT",
        ),
    }
    files |= {
        f"{name}/COPYING": (f"Copyright 2020 Acme\n\n{text}", name)
        for name, (text,) in FULL_TEXTS.items()
    }
    files |= {f"{name}/LICENSE": (text, name) for name, (text,) in FULL_TEXTS.items()}
    result_df = scan_licenses(
        create_small_table(
            spark, [(path, text) for path, (text, _) in files.items()], FILES_SCHEMA
        )
    )
    assert dict(result_df.select("path", "license").collect()) == {
        path: name for path, (_, name) in files.items()
    }


def reference_term_counts(text):
    text = re.sub(r"(\d)\.0\b", r"\1", re.sub(r"(\b|gpl)v(\d)", r"\1 \2", text.lower()))
    return Counter(re.findall(r"[^\W_]+(?:\.\d+)?", text))


def reference_scan(texts):
    """Yield each text's license and cosine similarity by scoring every passage against every template."""
    templates = [
        (name, reference_term_counts(variant))
        for name, variants in TEMPLATES.items()
        for variant in variants
    ]
    doc_freq = Counter(
        term
        for _, term in {(name, term) for name, terms in templates for term in terms}
    )

    def compute_tfidf(terms):
        idfs = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in terms
        }
        weights = {
            term: (1 + math.log(count)) * idfs[term] for term, count in terms.items()
        }
        return weights, math.hypot(*weights.values())

    def find_matches(passage):
        passage_weights, passage_norm = compute_tfidf(reference_term_counts(passage))
        for name, (weights, norm) in template_vectors:
            shared = passage_weights.keys() & weights.keys()
            if len(shared) >= 0.7 * len(weights) and not any(
                term[0].isdigit() for term in weights.keys() - shared
            ):
                cosine = round(
                    sum(passage_weights[term] * weights[term] for term in shared)
                    / passage_norm
                    / norm,
                    9,
                )
                if cosine >= 0.7:
                    yield -cosine, name, round(cosine * norm, 6)

    template_vectors = [(name, compute_tfidf(terms)) for name, terms in templates]
    spdx_tag = "SPDX-License-Identifier:"
    for text in texts:
        passages = [
            part
            for sep in (licenses.BLANK_LINE, "\n", licenses.SENTENCE_END)
            for part in re.split(sep, text)
        ]
        passages.append(re.split(licenses.LINE_OF_CODE, text, maxsplit=1)[0])
        candidates = filter(
            None, (min(find_matches(part), default=None) for part in passages)
        )
        best = min(
            candidates,
            key=lambda match: (match[1] == RIGHTS_RESERVED, -match[2], match[1]),
            default=None,
        )
        yield (
            (best[1], pytest.approx(-best[0]))
            if best
            else ("NOASSERTION" if spdx_tag in text else None, None)
        )


def test_prefilters_do_not_drop_matches(spark):
    rng, texts = random.Random(0), []
    for variant in (variant for variants in TEMPLATES.values() for variant in variants):
        # Build deliberately corrupted synthetic notices by dropping, duplicating and adding words.
        words = [
            word
            for word in variant.split()
            for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0])
        ]
        words += prose(len(texts), rng.randrange(3)).split()
        notice = textwrap.fill(
            " ".join(words), 70, initial_indent="# ", subsequent_indent="# "
        )
        texts.append(f"{rng.choice([notice, notice.upper()])}\n{prose(len(texts), 20)}")
    result_df = scan_licenses(
        create_small_table(
            spark, [(f"{n:04}", text) for n, text in enumerate(texts)], FILES_SCHEMA
        )
    )
    expected = list(reference_scan(texts))
    assert 0.1 < expected.count((None, None)) / len(texts) < 0.7
    assert [
        (row.license, row.cosine) for row in result_df.orderBy("path").collect()
    ] == expected


def test_cosine_similarity_matches_manual_calculation(spark):
    options = ScanOptions(
        {"A": ["alpha alpha shared"], "B": ["beta shared"]}, min_cosine=0.1
    )
    (row,) = scan_licenses(
        create_small_table(spark, [("f", "Shared, alpha, novel")], FILES_SCHEMA),
        options,
    ).collect()
    alpha = math.log(3 / 2) + 1
    shared = 1
    novel = math.log(3) + 1
    template_alpha = (1 + math.log(2)) * alpha
    expected = (
        (alpha * template_alpha + shared)
        / math.hypot(alpha, shared, novel)
        / math.hypot(template_alpha, shared)
    )
    assert (row.license, row.cosine) == ("A", pytest.approx(expected))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_small_table(spark, [], FILES_SCHEMA)).count() == 0
