"""Tests for random indexing, the quality network and held-out accuracy, using synthetic junk."""

from __future__ import annotations

from dataclasses import astuple
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shopwright.llm import jobs, random_indexing
from shopwright.llm.quality import Network, train_quality_model
from shopwright.llm.random_indexing import DIMENSIONS, learn_word_vectors
from shopwright.runtime import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    flip_held_out_labels,
    generate_text,
)
from tests.support import to_multiset


def labels(spark, rows):
    return inline_table(spark, rows, "doc_id long, label int")


def score_texts(spark, model, texts) -> list[float]:
    docs_df = make_documents_df(spark, enumerate(texts))
    return [row[0] for row in docs_df.select(model.score("text")).collect()]


def test_words_in_same_context_get_similar_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "seven green stones",
        generate_text(1, 2000),
    ] * 5
    docs_df = make_documents_df(spark, enumerate(texts))
    vectors = learn_word_vectors(docs_df)
    cat, dog, green = vectors.pool(pa.array(["cat", "dog", "green"]))[:, :DIMENSIONS]
    assert cat @ dog > cat @ green + 0.2
    assert np.array_equal(
        vectors.table, learn_word_vectors(docs_df.repartition(5)).table
    )


def test_task_count_scales_with_corpus_without_changing_vectors(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n)) for n in range(40)]
    ).repartition(20)
    assert random_indexing._task_limit(docs_df, 20) > random_indexing._task_limit(
        docs_df, 1 << 20
    )
    few_tasks, many_tasks = (
        learn_word_vectors(docs_df, 512, size) for size in (1 << 20, 20)
    )
    assert (
        np.array_equal(few_tasks.table, many_tasks.table)
        and len(few_tasks.table) == 512 + 1024
    )
    assert few_tasks.pool(pa.array([generate_text(1)])).any()
    with pytest.raises(ValueError, match="multiple"):
        learn_word_vectors(docs_df, 500)


def test_vectors_and_pooling_match_reference_implementation(spark):
    texts = ["the cat sleeps the DAY!!", "the dog", "alone", "", generate_text(1, 30)]
    vectors = learn_word_vectors(make_documents_df(spark, enumerate(texts)))
    index_vectors, contexts = np.zeros((2, *vectors.table.shape))
    for positions, signs in zip(*random_indexing._index_vectors()):
        index_vectors[np.arange(len(index_vectors)), positions] = signs
    sequences = [
        random_indexing._rows(pa.array(text.split())) for text in texts if text
    ]
    for sequence in chain(*sequences):
        for left, right in pairwise(sequence):
            contexts[left] += index_vectors[right]
            contexts[right] += index_vectors[left]

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    unit_contexts = {
        row: normalize(contexts[row]) for row in np.flatnonzero(contexts.any(1))
    }
    centroid = np.mean(list(unit_contexts.values()), 0)
    for row, context in unit_contexts.items():
        expected = 127 * normalize(
            normalize(index_vectors[row]) + normalize(context - centroid)
        )
        assert vectors.table[row] == pytest.approx(expected, abs=0.501)

    features = []
    for sequence in sequences[0]:
        token_vectors = [vectors.table[row] / 127 for row in sequence]
        mean = sum(token_vectors) / len(token_vectors)
        features += [
            *mean,
            mean @ mean,
            np.mean([a @ b for a, b in pairwise(token_vectors)]),
        ]
    assert vectors.pool(pa.array(texts))[0] == pytest.approx(
        [*features, np.log(6) / 10]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)))
    features = rng.normal(size=(9, 3))
    classes = rng.integers(2, size=9)
    steps = [1e-6 * rng.normal(size=param.shape) for param in astuple(network)]
    perturbed = Network(*(param + step for param, step in zip(astuple(network), steps)))
    loss_before, loss_after = (
        np.mean(np.logaddexp(0, net.logits(features)) - classes * net.logits(features))
        for net in (network, perturbed)
    )
    expected = sum(
        (g * step).sum() for g, step in zip(network.gradients(features, classes), steps)
    )
    assert loss_after - loss_before == pytest.approx(expected, rel=0.01)


def test_learns_to_detect_low_quality_text_despite_edge_case_rows(spark):
    def make_text(n: int) -> str:
        return (
            generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "!! ")
        )

    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(100, 300))]
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(100, 300)] + [
        (1, 0),
        (6, 1),
        (6, None),
        (None, 1),
    ]
    model = train_quality_model(docs_df, labels(spark, label_rows), max_rows=150)
    held_out_scores = score_texts(spark, model, map(make_text, range(400, 420)))
    assert [score > 0.5 for score in held_out_scores] == [
        n % 4 > 0 for n in range(400, 420)
    ]
    scores = score_texts(spark, model, [text for _, text in EDGE_CASE_ROWS])
    assert (
        scores[:3] == [0, 0, 0]
        and scores[5] == scores[6]
        and all(0 <= score <= 1 for score in scores)
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(make_documents_df(spark), labels(spark, []))
    assert score_texts(spark, model, ["some text", None]) == [0.5, 0]
    assert score_texts(spark, model, []) == []


def test_job_is_accurate_without_held_out_label_leakage(
    spark, sample, corpus, tmp_path
):
    scores_pdf = jobs.score_quality(spark, sample).toPandas()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].join(corpus, "doc_id").dropna()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    assert np.mean((held_out_pdf.score - held_out_pdf.quality) ** 2) < 0.03
    rescored_df = jobs.score_quality(
        spark, flip_held_out_labels(spark, sample, tmp_path)
    )
    assert to_multiset(rescored_df) == to_multiset(scores_pdf.itertuples(index=False))
