"""Tests for licence matching and inheritance."""

import collections
import itertools
import math
import random
import re
import textwrap

import pytest
from pyspark.sql.functions import col

from halfstar.llm import licence_texts as texts
from halfstar.llm.licence_matching import TemplateIndex
from halfstar.llm.licence_texts import UNRECOGNISED
from halfstar.llm.licences import scan_licences
from halfstar.runtime import literal_table
from tests.llm.corpus import make_prose, with_conflicting_columns, words
from tests.support import assert_same_rows, physical_plan

FILES_SCHEMA = "doc_id BIGINT, repo STRING, path STRING, text STRING"

# The copyright holder and project names are fictitious.
COPYRIGHT_HEADER = "Copyright (c) 2020 Some Body\nAll rights reserved.\n\n"
MIT = COPYRIGHT_HEADER + texts.MIT_TEXT
BSD = (
    COPYRIGHT_HEADER
    + texts.BSD_CONDITIONS
    + "\n"
    + texts.BSD_THIRD_CLAUSE
    + "\n"
    + texts.BSD_DISCLAIMER
)


def scanned(spark, files, *columns):
    files_df = literal_table(
        spark, [(i, *file) for i, file in enumerate(files)], FILES_SCHEMA
    )
    return [
        tuple(row)
        for row in scan_licences(files_df).orderBy("doc_id").select(*columns).collect()
    ]


def unigrams_and_bigrams(tokens):
    return [*tokens, *map(" ".join, itertools.pairwise(tokens))]


def brute_force_template_matches(segments, templates, min_similarity):
    """Yield `(template, start, end, cosine)` for the best-matching segment span from each start."""
    licences = {licence for licence, _ in templates}
    term_licence_pairs = {
        (term, licence)
        for licence, text in templates
        for term in unigrams_and_bigrams(text.split())
    }
    doc_freq = collections.Counter(term for term, _ in term_licence_pairs)

    def normalised_tfidf(tokens):
        idf = {term: math.log((1 + len(licences)) / n) for term, n in doc_freq.items()}
        counts = collections.Counter(unigrams_and_bigrams(tokens))
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1) for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = [word for segment in segments for word in segment]
    bounds = [0, *itertools.accumulate(map(len, segments))]
    for template_id, (_, template_text) in enumerate(templates):
        template_vector, size = normalised_tfidf(template_text.split()), len(
            template_text.split()
        )
        for start in bounds:
            stops = [
                stop for stop in bounds if 0 < stop - start <= size + max(size // 4, 16)
            ]
            vectors = (normalised_tfidf(text[start:stop]) for stop in stops)
            cosines = [
                sum(w * template_vector.get(t, 0) for t, w in v.items())
                for v in vectors
            ]
            if max(cosines, default=0) >= min_similarity - 1e-9:
                stop = next(
                    s
                    for s, cosine in zip(stops, cosines)
                    if cosine > max(cosines) - 1e-9
                )
                yield template_id, start, stop - 1, max(cosines)


@pytest.mark.parametrize("min_similarity", [0.8, 0.5])
def test_template_matching_agrees_with_brute_force(spark, min_similarity):
    rng = random.Random(1)
    long_template = words(1, 40) * 2
    template_tokens = [
        long_template,
        long_template[:50],
        long_template[5:9],
        words(2, 12),
        words(3, 1),
    ]
    templates = list(zip("ABBCD", map(" ".join, template_tokens)))

    def make_segments(seed):
        text = words(seed, rng.choice([0, 90, 230]))
        for tokens in rng.sample(template_tokens, 3):
            text += [word if rng.random() > 0.1 else "other" for word in tokens]
            text += words(-seed, rng.randrange(5))
        bounds = sorted({0, len(text), *rng.sample(range(len(text)), len(text) // 4)})
        return [text[a:b] for a, b in itertools.pairwise(bounds)]

    files = [make_segments(seed) for seed in range(10, 22)] + [[words(4, 30)]]
    separators = itertools.cycle([". ", "\n * ", " */", "\n\n"])
    rows = [
        (i, "".join(" ".join(s) + next(separators) for s in segments))
        for i, segments in enumerate(files)
    ]
    index = TemplateIndex(spark, templates, min_similarity)
    texts_df = literal_table(spark, rows, "digest INT, text STRING")
    result = index.match(texts_df.where(index.may_match(col("text"))))

    matches = (
        brute_force_template_matches(segments, templates, min_similarity)
        for segments in files
    )
    expected = [
        (i, *match) for i, file_matches in enumerate(matches) for match in file_matches
    ]
    assert len(expected) > 50
    assert_same_rows(
        result.select("digest", "template", "start", "end", "similarity"), expected
    )


def test_detects_spdx_tags_versions_restrictions_and_multiple_licences(spark):
    tag = "// SPDX-License-Identifier: {}\nint x;"
    gpl = texts.GNU_HEADER.format("General", "3")
    details = "\nSee the GNU General Public License for more details."
    gpl_reference = (
        "\n\nYou may apply the ordinary\nGNU General Public License, version 2.\n"
    )
    canonical = ["GPL-3.0-only", "GPL-2.0-only", "MIT OR Apache-2.0", "MIT AND GPL-3.0"]
    canonical.append("(MIT OR ISC) AND GPL-2.0-or-later WITH Classpath-exception-2.0")
    cases = {tag.format(expression): expression for expression in canonical} | {
        "<!-- spdx-license-identifier: (lgpl-2.1+ or mit)-->": "LGPL-2.1-or-later OR MIT",
        tag.format("MIT AND Unheard-Of-1.0"): f"MIT AND {UNRECOGNISED}",
        tag.format("GPL-3.0-or-later") + gpl + details: "GPL-3.0-or-later",
        tag.format("MIT OR ISC") + gpl: "GPL-3.0 AND (MIT OR ISC)",
        "This work is licensed under a CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This file is distributed under the terms of the Creative Commons\n"
        "Attribution-Non-Commercial 4.0 International.": "CC-BY-NC-4.0",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991{gpl_reference}": "LGPL-2.0",
        f"GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989\n{details}": "GPL-1.0",
        f"MOZILLA PUBLIC LICENSE\n Version 1.1\n{make_prose(1)}{texts.OLD_MOZILLA_HEADER}": "MPL-1.1",
        f"Mozilla Public License Version 2.0\n{texts.MOZILLA_SECONDARY_LICENCES}": "MPL-2.0",
        f"{MIT}\n{gpl}{details}": "GPL-3.0 AND MIT",
        f"Parts are under the GNU GPL v2.{texts.MIT_TEXT}": "GPL-2.0 AND MIT",
        "Frob is dual-licensed under the MIT License and the GNU GPL v3.": "GPL-3.0 AND MIT",
        texts.GNU_HEADER.format("General", "4"): UNRECOGNISED,
        "Licensed under the GNU General Public License.": UNRECOGNISED,
        "Licensed under CC BY 4.0.\nThe logo: CC BY-NC 2.5.": f"CC-BY-4.0 AND {UNRECOGNISED}",
        "This file is not licensed under the MIT License.": UNRECOGNISED,
        texts.MIT_TEXT.replace(
            "free of charge", "for non-commercial ends"
        ): UNRECOGNISED,
    }
    files = [("r", f"{i}.src", text) for i, text in enumerate(cases)] + [
        ("r", "LICENSE", MIT)
    ]
    result = scanned(spark, files, "licence", "licences")
    assert [licence for licence, _ in result] == [*cases.values(), "MIT"]
    assert result[4][1] == ["GPL-2.0-or-later", "ISC", "MIT"]


def test_custom_templates_match_without_licence_keywords(spark):
    templates = [
        ("Beer", "buy me a beer some day"),
        ("Same", "Buy me a beer, some day"),
    ]
    files_df = literal_table(
        spark, [(1, "r", "a", f"{make_prose(1)} Buy me a beer some day!")], FILES_SCHEMA
    )
    assert scan_licences(files_df, templates).first().licence == "Beer"


def test_intermediate_data_stays_small_with_many_short_paragraphs(spark, task_metrics):
    text = "".join(f"MIT License{i % 10 or ''}\n\n" for i in range(1000))
    with task_metrics() as tasks:
        assert scanned(spark, [("r", "NOTICE", text)], "licence") == [("MIT",)]
    assert (
        0
        < sum(task.bytes_shuffled + task.bytes_written for task in tasks)
        < 10 * len(text)
    )


def test_detects_headers_and_notices_anywhere_in_file(spark):
    gnu = texts.GNU_HEADER.replace("This program", "Frob")
    cases = {
        textwrap.indent(gnu.format("General", "2"), "# ") + "\nimport os": "GPL-2.0",
        textwrap.indent(gnu.format("Lesser General", "3"), "// "): "LGPL-3.0",
        "/*\n" + textwrap.indent(BSD, " * ", bool) + "\n */\nint x;": "BSD-3-Clause",
        textwrap.indent(COPYRIGHT_HEADER + texts.APACHE_HEADER, "-- "): "Apache-2.0",
        "// SPDX-License-Identifier: MPL-2.0\nlet x;": "MPL-2.0",
        f"{make_prose(1, 100_000)}\nReleased under the MIT Licence.": "MIT",
        f"{make_prose(2)} Licensed under CC BY-NC 4.0. {make_prose(3)}": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Distributed under the GNU GPLv3.": "GPL-3.0",
        COPYRIGHT_HEADER: texts.PROPRIETARY,
        "She lost her driving license while visiting MIT last spring.": None,
    }
    files = [("r", f"{i}.src", text) for i, text in enumerate(cases)]
    assert scanned(spark, files, "licence") == list(zip(cases.values()))


def test_detects_multi_paragraph_headers_without_comment_prefixes(spark):
    def make_multi_paragraph_header(text):
        return COPYRIGHT_HEADER + re.sub(r"(?<=[.:])\s+", "\n\n", text.strip())

    headers = {
        "MIT": make_multi_paragraph_header(texts.MIT_TEXT),
        "BSD-2-Clause": make_multi_paragraph_header(
            texts.BSD_CONDITIONS + texts.BSD_DISCLAIMER
        ),
        "BSD-3-Clause": make_multi_paragraph_header(BSD.removeprefix(COPYRIGHT_HEADER)),
    }
    before = make_prose(1, 400)
    after = make_prose(2, 400)
    layouts = ['"""\n{}\n"""\nimport os', "<!--\n{}\n-->\n<p>", "/*\n{}\n*/\nint x;"]
    layouts += [f"{before}\n\n{{}}\n\n{after}", f"{before} /* {{}} */ {after}"]
    cases = {
        layout.format(text): licence
        for licence, text in headers.items()
        for layout in layouts
    }
    cases[texts.MIT_TEXT.replace("\n", "\r\n\r\n")] = "MIT"
    unrelated = (
        f"{before}\n\nShe lost her license.\n\nThe software is provided.\n\n{after}"
    )

    files = [("r", f"{i}.src", text) for i, text in enumerate([*cases, unrelated])]
    result = scanned(
        spark, [*files, ("r", "LICENSE", "ISC License")], "licence", "origin"
    )
    expected = [(licence, "header") for licence in cases.values()]
    assert result == [*expected, ("ISC", "inherited"), ("ISC", "licence_file")]


def test_inherits_from_nearest_licence_file(spark, no_broadcast):
    apache = "Apache License\nVersion 2.0, January 2004\n\n" + make_prose(1, 1500)
    apache_path = "dual/LICENSE-APACHE"
    cases = {
        ("r", "LICENSE", MIT): ("MIT", "licence_file", "LICENSE"),
        ("r", "a/b/c.py", "x"): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/COPYING.txt", BSD): (
            "BSD-3-Clause",
            "licence_file",
            "lib/COPYING.txt",
        ),
        ("r", "./lib//deep/d.c", "x"): ("BSD-3-Clause", "inherited", "lib/COPYING.txt"),
        ("r", "library/license.py", "x"): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/own.c", "// ISC License"): ("ISC", "header", "lib/own.c"),
        ("r", "odd/LICENCE", "Ask me."): (UNRECOGNISED, "licence_file", "odd/LICENCE"),
        ("r", "odd/e", "x"): (UNRECOGNISED, "inherited", "odd/LICENCE"),
        ("r", "dual/LICENSE-MIT", MIT): ("MIT", "licence_file", "dual/LICENSE-MIT"),
        ("r", apache_path, apache): ("Apache-2.0", "licence_file", apache_path),
        ("r", "dual/f", "x"): ("Apache-2.0 AND MIT", "inherited", apache_path),
        ("other", "a/b/c.py", "x"): (None, "none", None),
    }
    assert scanned(spark, cases, "licence", "origin", "stated_in") == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "LICENSE", MIT)] * 2 + [
        (None, None, "a/b", None),
        (3, None, "", ""),
    ]
    rows += [
        (4, None, None, "x"),
        (5, "r", None, "ISC License"),
        (6, None, "d/" * 500 + "f", "x"),
    ]
    files_df = with_conflicting_columns(literal_table(spark, rows, FILES_SCHEMA))
    result = scan_licences(files_df)
    expected = [(doc_id, "MIT") for doc_id in (1, 1, None, 3, 6)] + [
        (4, None),
        (5, "ISC"),
    ]
    assert_same_rows(result.select("doc_id", "licence"), expected)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", physical_plan(result))
    assert scan_licences(files_df.limit(0)).isEmpty()
