"""Tests for license detection using synthetic notices."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from shopwright.llm import jobs
from shopwright.llm.license_templates import Template, standard_templates
from shopwright.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset, collect_rows

FULL_TEXTS = {name: text for name, text, _ in standard_templates() if "\n" in text}
MATCHER = LicenseMatcher(standard_templates(), 0.8)


def matches_in(text: str) -> list[tuple]:
    return [
        tuple(match.values()) for match in MATCHER(pa.array(["a\nb", text]))[1].as_py()
    ]


def reference_dice_coefficient(first: str, second: str) -> float:
    a, b = (
        Counter(pairwise(re.findall(r"\w+", text.lower()))) for text in (first, second)
    )
    return 2 * (a & b).total() / (a.total() + b.total())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_best_span_per_template_matches_brute_force(min_dice):
    rng = random.Random(2)
    texts = [rng.choices("aabbcx", k=rng.randint(2, 30)) for _ in range(40)]
    for size in (2, 3, 5, 8, 13):
        template_text = " ".join(rng.choices("abc", k=size))
        matcher = LicenseMatcher([Template("L", template_text)], min_dice)
        for words, matches in zip(
            texts, matcher(pa.array(map("\n".join, texts))).to_pylist()
        ):
            neg_dice, first, last = min(
                (
                    -reference_dice_coefficient(
                        " ".join(words[first : last + 1]), template_text
                    ),
                    first + 1,
                    last + 1,
                )
                for first, last in combinations(range(len(words)), 2)
            )
            expected = [("L", -neg_dice, first, last)] if -neg_dice >= min_dice else []
            assert [tuple(match.values()) for match in matches] == expected


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("Now released under the GPLv3, at last", ["GPL-3.0"]),
        (
            f"{generate_text(1, 400)} {' '.join(FULL_TEXTS['MIT'].split())} {generate_text(2)}",
            ["MIT"],
        ),
        (FULL_TEXTS["Apache-2.0"].partition("APPENDIX")[0], ["Apache-2.0"]),
        ("Licensed under the GNU General Public License, version 1.", ["GPL-1.0"]),
        ("Licensed under the GNU General Public License, version 4.", []),
        ("Licensed under the GNU General Public License, version 2.5.", []),
        ("Photo licensed under CC BY-SA 2.0", ["CC-BY-SA-2.0"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_inline_notices_match_only_exact_license_version(text, names):
    assert [name for name, *_ in matches_in(text)] == names


def test_every_template_matches_itself():
    names, texts, _ = zip(*standard_templates())
    actual = [
        [match["license"] for match in row]
        for row in MATCHER(pa.array(texts)).to_pylist()
    ]
    assert actual == [[name] for name in names]


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_detects_rewrapped_license_in_long_document(name):
    comment = textwrap.indent(textwrap.fill(FULL_TEXTS[name], 50), " * ")
    ((license_id, dice, first_line, _),) = matches_in(
        f"{generate_text(1, 5000)}\n{comment}\n{generate_text(2)}"
    )
    assert (license_id, first_line) == (name, 2) and dice > 0.95


def test_distinguishes_adjacent_notices():
    text = (
        "(c) 2020 Some One. All rights reserved.\nRELEASED UNDER THE MIT LICENCE\n" * 2
    )
    assert matches_in(text) == [
        ("LicenseRef-All-Rights-Reserved", 1, 1, 1),
        ("MIT", 1, 2, 2),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Quill License.",
        "This work is licensed under the",
        "She studied at MIT.",
    ],
)
def test_similar_wording_produces_no_false_positives(text):
    assert matches_in(text) == []


def test_edge_case_rows_have_no_license(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (30, "Licensed under CC BY-SA 4.0")]
    )
    expected = [(doc_id, None, None) for doc_id, _ in EDGE_CASE_ROWS] + [
        (30, "CC-BY-SA-4.0", 1.0)
    ]
    assert collect_rows(scan_licenses(docs), "doc_id", "license", "dice") == expected
    assert scan_licenses(docs, templates=[]).filter("size(matches) > 0").isEmpty()
    assert scan_licenses(make_documents_df(spark)).isEmpty()


def test_job_finds_documents_with_license_notices(spark, sample, corpus):
    actual = jobs.find_licenses(spark, sample).selectExpr(
        "doc_id", "license IS NOT NULL"
    )
    assert to_multiset(actual) == to_multiset(
        corpus.text.str.contains("(?i)licen[sc]e|rights reserved").items()
    )
