"""Tests for benchmark decontamination against a reference edit distance, using synthetic items."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.llm import jobs
from shopwright.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from shopwright.llm.edit_distance import substring_distance
from shopwright.runtime import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, executed_plan

QUESTION = (
    "Which river flows through the invented town of Tarnwick, and where does it rise?"
)


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "z", "á"]) + text[pos + rng.randint(0, 1) :]
    return text


def make_benchmark_df(spark, *rows):
    return with_conflicting_columns(
        inline_table(spark, rows, "item_id long, text string")
    )


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abéz", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_finds_exactly_the_matches_within_max_edit_distance(error_rate):
    rng = random.Random(5)
    items = ["".join(rng.choices("abcá", k=size)) for size in (1, 9, 20, 64, 65, 140)]
    texts = [
        "abz"[: n % 3]
        + apply_random_edits(
            item, rng.randint(0, int(2 * error_rate * len(item)) + 1), rng
        )
        for item in items
        for n in range(14)
    ]
    texts = [f" {text} " for text in texts]
    actual = BenchmarkIndex(list(enumerate(items)), error_rate).matches_in(texts)
    for text, matches in zip(texts, actual):
        distances = {
            n: reference_edit_distance(f" {item} ", text)
            for n, item in enumerate(items)
        }
        expected = {
            n: d for n, d in distances.items() if d <= int(error_rate * len(items[n]))
        }
        assert dict(match[:2] for match in matches) == expected


@pytest.mark.parametrize("block_chars", [10, 10_000])
def test_edge_case_matches_are_independent_of_block_size(spark, block_chars):
    leaks = [
        (20, f"{generate_text(1, 300_000)} {QUESTION.upper().replace(' ', '\n ')}"),
        (21, QUESTION.replace("river", "rivre").replace("town", "twn")),
        (None, "Name the seventh moon of Quill."),
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *leaks, (22, QUESTION[:50])])
    items = [(1, QUESTION), (1, QUESTION), (2, None), (3, "?"), (None, leaks[2][1])]
    matches = find_contamination(
        docs, make_benchmark_df(spark, *items), block_chars=block_chars
    )
    assert to_multiset(matches) == to_multiset(
        [(20, 1, 0, 7, True), (21, 1, 3, 7, True), (None, None, 0, 3, True)]
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, *items), block_chars=block_chars
    )
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        [*EDGE_CASE_ROWS, (22, QUESTION[:50])]
    )


def test_multi_block_benchmark_uses_single_scan(spark):
    items = [(n, generate_text(n, 12)) for n in range(40)]
    docs = make_documents_df(
        spark, [(n, f"{generate_text(-n - 50, 30, 'bb')} {text}") for n, text in items]
    )
    matches = find_contamination(
        docs, make_benchmark_df(spark, *items), block_chars=300
    )
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n, _ in items
    )
    assert executed_plan(matches).count("ArrowEvalPython") == 1


def test_short_items_match_whole_words_without_flagging_contamination(spark, tmp_path):
    rows = [
        (1, "No, thanks."),
        (2, "Nothing is known."),
        (3, QUESTION),
        (3, f"{QUESTION[1:]} No"),
    ]
    docs = make_documents_df(spark, rows)
    items = make_benchmark_df(spark, (7, "No."), (9, QUESTION), (8, QUESTION))
    assert to_multiset(
        drop_contaminated(docs, items).select("doc_id", "text")
    ) == to_multiset(rows[:2])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert to_multiset(jobs.find_benchmark_leaks(spark, tmp_path)) == to_multiset(
        [
            (1, False, 0, None, None, 1),
            (2, False, 0, None, None, 0),
            (3, True, 2, 8, 0, 1),
        ]
    )


def test_empty_inputs_produce_no_matches(spark):
    docs = make_documents_df(spark, [(1, QUESTION)])
    assert find_contamination(docs, make_benchmark_df(spark)).isEmpty()
    assert drop_contaminated(docs, make_benchmark_df(spark)).count() == 1
    assert find_contamination(
        make_documents_df(spark), make_benchmark_df(spark, (1, QUESTION))
    ).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample, corpus):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in corpus.text.items()
    ]
    assert any(flag for _, flag in expected)
    flags = jobs.find_benchmark_leaks(spark, sample).select("doc_id", "contaminated")
    assert to_multiset(flags) == to_multiset(expected)
