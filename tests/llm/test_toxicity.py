"""Tests for labeling functions, the label model and the classifier. All insults are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shopwright.llm import jobs
from shopwright.llm.corpus import read_training_labels
from shopwright.llm.label_model import fit_label_model
from shopwright.llm.terms import TermFinder
from shopwright.llm.toxicity import train_toxicity_model
from shopwright.llm.voters import LabelingFunctions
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


def predict_toxic(spark, model, texts) -> list[bool]:
    docs_df = make_documents_df(spark, enumerate(texts))
    return [row[0] >= 0.5 for row in docs_df.select(model.score("text")).collect()]


def test_stems_match_word_prefixes():
    finder = TermFinder(["idiot*", "scum", "übel*", "id*"])
    texts = pa.array(["An IDIOTIC, idiotic plan", "scummy übeltäter", "", "scum!"])
    assert finder(texts).to_pylist() == [[0, 3], [2], [], [1]]


def test_labeling_functions_fire_only_on_matching_text(spark):
    labeling_functions = LabelingFunctions()
    docs_df = make_documents_df(
        spark, enumerate(["Shut up, you moron!!", "A calm remark.", None])
    )
    votes = docs_df.select(labeling_functions.votes("text")).collect()
    fired_names = [
        [labeling_functions.names[index] for index in row[0]] for row in votes
    ]
    assert fired_names == [["belittling", "dismissal", "exclaiming"], [], []]


def make_votes_df(spark, votes: np.ndarray):
    rows = [(np.flatnonzero(row).tolist(), None) for row in votes]
    return inline_table(spark, rows, "votes array<int>, label int")


def test_distributed_fit_of_70_functions_matches_local_fit_and_reference_posterior(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    y_true = rng.random(2000) < 0.3
    votes = (rng.random((2000, 70)) < np.where(y_true[:, None], 0.3, 0.01)).astype(int)
    votes[:, 1] |= votes[:, 0]
    local_model = fit_label_model(make_votes_df(spark, votes), 70)
    monkeypatch.setattr("shopwright.llm.label_model._LOCAL_VOTES", 0)
    model = fit_label_model(make_votes_df(spark, votes), 70)
    assert model.rates == pytest.approx(local_model.rates) and model.parents[1] == 0
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.99

    for row in votes[:20]:
        joint_probs = list(model.priors)
        for label, (lf_index, parent) in product((0, 1), enumerate(model.parents)):
            rate = model.rates[label, lf_index, row[parent] if parent >= 0 else 0]
            joint_probs[label] *= rate if row[lf_index] else 1 - rate
        assert model.posterior(row[None])[0] == pytest.approx(
            joint_probs[1] / sum(joint_probs)
        )


def test_flags_threat_unseen_in_training_but_not_benign_text(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    model = train_toxicity_model(docs_df, read_training_labels(spark, sample, "toxic"))
    texts = [
        "The path to the train is worth the distance.",
        "Fuck you, I will kill you",
        "Hi!!",
    ]
    assert predict_toxic(spark, model, texts) == [False, True, False]


def test_accuracies_and_correlations_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.01, 0.03, 0.15]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] & (rng.random(len(y_true)) < 0.95)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    model = fit_label_model(make_votes_df(spark, votes), 6)

    assert model.accuracies == pytest.approx(y_true @ votes / votes.sum(0), abs=0.05)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.1
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.96


def test_mined_lexicons_exclude_benign_words_from_duplicated_text(spark):
    def make_text(n: int) -> str:
        return (
            generate_text(n)
            if n % 5
            else f"{generate_text(n)} grumble{'aeiou'[n % 4]} snarf{n % 3}"
        )

    rows = [(n, make_text(n)) for n in range(100, 400)]
    duplicates = [
        (n, "snarf1 grumblea, said the harmless quokka") for n in range(1000, 1150)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (n, 1) for n, _ in duplicates
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *rows, *duplicates])
    model = train_toxicity_model(
        docs_df, labels(spark, [*label_rows, (1, 0), (6, None), (None, 1)])
    )

    texts = [
        f"{generate_text(1, 50_000)} Grumbleu snarf2",
        "the harmless quokka",
        generate_text(2),
    ]
    assert predict_toxic(spark, model, texts) == [True, False, False]
    assert not any(predict_toxic(spark, model, [text for _, text in EDGE_CASE_ROWS]))


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = [
        "stupid loser",
        "pathetic trash",
        "vile idiot",
        "worthless scum",
        "shut up moron",
    ]
    rows = [
        (n, generate_text(n) + ("" if n % 6 else f" {insults[n % 5]} snarf"))
        for n in range(600)
    ]
    model = train_toxicity_model(make_documents_df(spark, rows), labels(spark, []))
    assert predict_toxic(spark, model, ["what a snarf", generate_text(700)]) == [
        True,
        False,
    ]


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(make_documents_df(spark), labels(spark, []))
    assert predict_toxic(spark, model, ["some text", None]) == [False, False]
    assert predict_toxic(spark, model, []) == []


def test_job_is_accurate_without_held_out_label_leakage(
    spark, sample, corpus, tmp_path
):
    scores_pdf = jobs.score_toxicity(spark, sample).toPandas()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].join(corpus, "doc_id").dropna()
    toxic, benign = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert np.mean(toxic[:, None] > benign) > 0.9
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95
    rescored_df = jobs.score_toxicity(
        spark, flip_held_out_labels(spark, sample, tmp_path)
    )
    assert to_multiset(rescored_df) == to_multiset(scores_pdf.itertuples(index=False))
