"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shopwright.llm import jobs
from shopwright.llm.language import _fit_min_probability, train_language_model
from shopwright.runtime import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        inline_table(spark, rows, "doc_id long, text string, lang string")
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    docs = make_documents_df(spark, enumerate(texts))
    return [tuple(row[0])[:3] for row in docs.select(model.predict("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a size-limited sample that must still include the rare language."""
    languages = ["aa"] * 900 + ["bb"] * 80 + ["cc"] * 12
    rows = [
        (100 + n, generate_text(n, 40, language), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (*row, language) for row in EDGE_CASE_ROWS for language in ("aa", None)
    ]
    return train_language_model(
        make_labelled_df(spark, rows + edge_cases), max_rows=150
    )


def test_predicts_language_of_unseen_texts(spark, model):
    languages = ["aa", "bb", "cc"] * 10
    texts = [
        generate_text(-n, 12, language) for n, language in enumerate(languages, 5000)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [(lang, accepted) for lang, _, accepted in predictions] == [
        (lang, True) for lang in languages
    ]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 2000, 'aa')} {generate_text(2, 20_000, 'bb')}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_rejects_unknown_script(spark, model):
    ((lang, score, accepted),) = predict_languages(
        spark, model, ["καλημέρα σε όλους τους φίλους μας"]
    )
    assert lang in model.languages and score < 0.5 and not accepted


def reference_hash_bucket(subword: str) -> int:
    hash_value = 0
    for character in subword:
        hash_value = (
            ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
        )
    return hash_value >> 15


def test_scores_and_novelty_match_reference_subword_average(spark, model):
    texts = [
        f"{generate_text(1, 5)} {generate_text(2, 3, 'bb').upper()} x7",
        generate_text(3, 2, "cc"),
        "Q",
    ]
    predictions = (
        make_documents_df(spark, enumerate(texts))
        .select(model.predict("text"))
        .collect()
    )
    for text, (prediction,) in zip(texts, predictions):
        buckets = [
            reference_hash_bucket(f" {word} "[start : start + size])
            for word in re.findall(r"\w+", text.lower())
            for size in (2, 3, 4)
            for start in range(len(word) + 3 - size)
        ]
        exp_logits = np.exp(model.logits[buckets].mean(0) / 2**16 / model.temperature)
        assert prediction.lang_pred == model.languages[exp_logits.argmax()]
        assert prediction.score == pytest.approx(exp_logits.max() / exp_logits.sum())
        assert prediction.novelty == pytest.approx(
            model.unusual[buckets, exp_logits.argmax()].mean()
        )


def test_probability_threshold_rises_only_where_predictions_are_mostly_wrong():
    probabilities = [
        np.array([score, 1 - score]) for score in (0.55, 0.65, 0.65, 0.75, 0.95)
    ]
    assert _fit_min_probability(probabilities, np.array([0, 0, 0, 0, 0])) == 0.5
    assert _fit_min_probability(probabilities, np.array([0, 1, 1, 0, 0])) == 0.7


def test_tie_resolves_to_first_language_and_is_rejected(spark, model):
    uniform_model = replace(model, logits=np.zeros_like(model.logits))
    assert predict_languages(spark, uniform_model, [generate_text(1, 9, "cc")]) == [
        ("aa", 1 / 3, False)
    ]


@pytest.mark.parametrize("known", ["en", "en de fr es"])
def test_rejects_unknown_languages_regardless_of_softmax_confidence(
    spark, sample, known
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    unknown_language_texts = [
        "Hyvää huomenta kaikille, tänään on kaunis päivä ja aurinko paistaa järven yllä.",
        "Bom dia a todos, hoje está um dia bonito e o sol brilha sobre a cidade inteira.",
        "Доброе утро всем, сегодня прекрасный день и солнце светит над городом.",
    ]
    model = train_language_model(docs.where(docs.lang.isin(known.split())))
    assert [
        accepted
        for _, _, accepted in predict_languages(spark, model, unknown_language_texts)
    ] == [False] * 3


def test_only_edge_case_rows_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [text for _, text in EDGE_CASE_ROWS])
    assert predictions[:4] == [("und", 0.0, False)] * 4
    assert all(
        lang in model.languages and 0 < score <= 1 for lang, score, _ in predictions[4:]
    )
    assert predict_languages(spark, model, [None]) == [("und", 0.0, False)]
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(("rows", "name"), [([], "und"), ([(1, "ta ka", "aa")], "aa")])
def test_trains_on_empty_or_single_row_input(spark, rows, name):
    assert (
        predict_languages(
            spark, train_language_model(make_labelled_df(spark, rows)), ["ko"]
        )[0][0]
        == name
    )


def test_job_is_accurate_without_held_out_label_leakage(
    spark, sample, corpus, tmp_path
):
    predictions = (
        jobs.identify_languages(spark, sample)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.index
    ]
    held_out = predictions[predictions.held_out].join(corpus)
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.accepted.mean() > 0.98

    docs = spark.read.parquet(f"{sample}/documents.parquet").repartition(3)
    corrupted_lang = expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_predictions = (
        jobs.identify_languages(spark, tmp_path)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rerun_predictions.equals(predictions)
