"""Tests for the ragged array, word splitting, sampling, calibration and file helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.llm.arrays import (
    UnionFind,
    lengths_to_offsets,
    row_sums,
    slices_by_size,
)
from shopwright.llm.calibration import fit_temperature, sigmoid
from shopwright.llm.corpus import sample_texts, resolve_labels
from shopwright.llm.files import create_file, create_output_folder, open_file
from shopwright.llm.words import normalize, split_words
from shopwright.runtime import inline_table
from tests.llm.support import make_documents_df, reference_connected_components
from tests.support import to_multiset


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 3, 8191, 8192, 20_000]), max_size=6))
def test_row_sums_match_reference(lengths):
    offsets = lengths_to_offsets(lengths)
    values = np.arange(2 * offsets[-1]).reshape(-1, 2)
    expected = [
        values[start:stop].sum(0).tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert row_sums(values.__getitem__, offsets, 2).tolist() == expected


def test_oversized_row_gets_its_own_slice():
    assert list(slices_by_size(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(20)
    union_find.join(*np.array(edges).T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(20), edges
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\v "), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    flat_words = words.distinct.take(words.ids).cast(pa.binary()).to_pylist()
    actual = [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [text.encode().split() for text in texts]


def test_normalize_lowercases_and_strips_punctuation():
    assert normalize(pa.array([" “Ça”—VA,\n2x! ", "?"])).to_pylist() == ["ça va 2x", ""]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(np.outer(3 * logits, [0, 1]), labels) == pytest.approx(
        3, rel=0.1
    )


def test_sample_respects_row_limit_and_has_unique_ids(spark):
    docs = make_documents_df(spark, [(n % 10, f"text {n}") for n in range(30)])
    rows = [(n, n % 2) for n in range(5, 40)] + [(6, 1), (4, None)]
    labels = resolve_labels(docs, inline_table(spark, rows, "doc_id long, label int"))
    assert to_multiset(labels) == to_multiset([(5, 1), (6, 1), (7, 1), (8, 0), (9, 1)])
    ids = [row.doc_id for row in sample_texts(docs, labels, 3).collect()]
    assert len(ids) == len(set(ids)) == 3


def test_file_creation_is_atomic(spark, tmp_path):
    folder = tmp_path / "odd name 100%"
    uri = f"{create_output_folder(spark, folder, 'test').uri}/data.gz"
    with pytest.raises(InterruptedError), create_file(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (folder / "data.gz").exists()
    with create_file(uri) as stream:
        stream.write(b"whole")
    assert open_file(uri).read() == (folder / "data.gz").read_bytes() == b"whole"
    with pytest.raises(FileExistsError):
        create_output_folder(spark, folder, "test")
