"""Tests for fill-in-the-middle against a token-based reference implementation on synthetic text."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from shopwright.llm import jobs
from shopwright.llm.fill_in_middle import (
    WORD_UNIT_PATTERN,
    Sentinels,
    fill_in_middle,
    restore,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset, executed_plan, collect_rows


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, percent: int = 50
) -> tuple:
    text = text or ""
    tokens = re.findall(WORD_UNIT_PATTERN, text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= percent
    ):
        return doc_id, len(tokens), "plain", None, None, text
    low, high = sorted(value % (len(tokens) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:low], tokens[low:high], tokens[high:])
    )
    form = "spm" if hash_values[3] % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(tokens), form, len(prefix), len(middle), f"{context}<M>{middle}"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "a",
        "🙂",
        "é",
        "<",
        "<S",
        "P>",
        "M",
        ">",
        "\0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for n in range(-300, 300)
    ]
    return [*EDGE_CASE_ROWS, *rows, (301, " " * 50_000), (302, "one <M> two")]


@pytest.mark.parametrize("percent", [50, 100])
def test_splits_formats_and_outputs_match_reference(spark, percent):
    rows = make_edge_case_rows()
    actual = fill_in_middle(make_documents_df(spark, rows), percent=percent)
    actual = actual.withColumn("restored", restore(actual.output, actual.form))
    expected = [
        (*reference_fill_in_middle(*row, percent), row[1] or "") for row in rows
    ]
    assert collect_rows(actual) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected), "some cuts should coincide"


def test_round_trips_with_custom_unit_pattern_and_sentinels(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    rows = [
        (n, f"{generate_text(n, 5)} <P>\n{generate_text(n + 1, 3)}\nend")
        for n in range(40)
    ]
    fim_df = fill_in_middle(
        make_documents_df(spark, rows), 7, 100, 50, sentinels, r"[^\n]*\n|[^\n]+"
    )
    result = fim_df.select(
        "doc_id", restore(fim_df.output, fim_df.form, sentinels), "n"
    )
    assert collect_rows(result) == [(*row, 3) for row in rows]
    assert fim_df.filter("form = 'plain'").isEmpty()


@pytest.mark.parametrize("marks", ["a,a,b", "ab,bc,x", "aba,x,y", "abc,b,x", ",x,y"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="confused"):
        Sentinels(*marks.split(","))


def test_raises_when_unit_pattern_does_not_cover_text(spark):
    with pytest.raises(Exception, match="does not cover"):
        fill_in_middle(
            make_documents_df(spark, [(1, "two words")]), unit=r"\w+"
        ).collect()


def test_empty_input_produces_empty_output(spark):
    assert fill_in_middle(make_documents_df(spark)).isEmpty()


def test_job_hashes_outputs_and_restores_texts_in_single_pass(spark, sample, corpus):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        *metadata, output = reference_fill_in_middle(doc_id, text)
        return (
            *metadata,
            sha256(output.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = jobs.move_middles_to_the_end(spark, sample)
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*row) for row in corpus.text.items()
    )
    plan = executed_plan(actual)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
