"""Toxicity scoring with weak supervision.

Noisy labeling functions (LFs) vote on every document. A label model estimates their accuracies and
correlations from the votes and assigns each document a soft label. A linear classifier over votes,
words and stems is trained on those labels, so it also learns terms that no LF covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopwright.functions.sql import aliased_columns
from shopwright.llm.calibration import sigmoid
from shopwright.llm.corpus import sample_texts, resolve_labels
from shopwright.llm.descent import adam
from shopwright.llm.label_model import LabelModel, fit_label_model, vote_matrix
from shopwright.llm.tasks import TextFunction, map_texts
from shopwright.llm.terms import TermFinder, TermMatrix, to_coo, select_predictive_terms
from shopwright.llm.voters import LabelingFunctions, mine_labeling_functions
from shopwright.runtime import materialize

_MIN_FEATURE_PRECISION = 0.5
_L1_PENALTY = 0.1
_STEPS, _LEARNING_RATE = 600, 0.3
# Large early gradients must decay fast enough for the small L1 penalty to affect the weights.
_ADAM_BETA2 = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and its label model. ``weights`` holds term weights, then LF weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null or empty text scores as non-toxic.

        Each distinct word counts once regardless of position, so long text does not dilute the
        score. Identical texts get identical scores.
        """

        def build_scorer() -> TextFunction:
            extractors = TermFinder(self.terms), self.voters.prepare()

            def score_texts(texts: pa.Array) -> pa.Array:
                logits = np.full(len(texts), self.bias)
                for extract, weights in zip(
                    extractors, np.split(self.weights, [len(self.terms)])
                ):
                    rows, feature_ids = to_coo(extract(texts))
                    logits += np.bincount(rows, weights[feature_ids], len(texts))
                return pa.array(sigmoid(logits))

            return score_texts

        return map_texts(text, build_scorer, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: LabelingFunctions = LabelingFunctions(),
    max_seed_rows: int = 15_000,
    max_rows: int = 30_000,
) -> ToxicityModel:
    """Fit the label model on the votes for all documents, then train the classifier on its labels.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 otherwise) and may be empty. Null labels
    and ids are ignored, and ids are deduplicated by keeping the highest label. Known labels anchor
    the label model, and additional lexicons are mined from at most ``max_seed_rows`` of their texts.
    The classifier is trained only on the soft labels of at most ``max_rows`` documents, with one
    weight per LF and predictive term. An LF with little support in that sample keeps its label
    model weight. Other columns are ignored, and empty input produces a model based only on its LFs.
    """
    known_labels = resolve_labels(docs, labels).selectExpr(
        "doc_id", "CAST(label > 0 AS int) AS label"
    )
    known_labels = materialize(known_labels, "labels")
    seeds = sample_texts(docs, known_labels, max_seed_rows).groupBy("text")
    seeds = materialize(
        seeds.agg(*aliased_columns(doc_id="min(doc_id)", label="max(label)")), "seeds"
    )
    mined_lfs = mine_labeling_functions(seeds)
    lfs = mined_lfs | lfs
    n_mined = len(mined_lfs.names)
    n_lfs = len(lfs.names)

    votes = docs.select("doc_id", lfs.votes("text").alias("votes")).filter(
        "doc_id IS NOT NULL"
    )
    votes = materialize(
        votes.groupBy("doc_id").agg(*aliased_columns(votes="max(votes)")), "votes"
    )
    label_model = fit_label_model(votes.join(known_labels, "doc_id", "left"), n_lfs)

    @arrow_udf("double")
    def posterior(lf_indices: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(vote_matrix(lf_indices, n_lfs)))

    sample = sample_texts(docs, votes, max_rows).withColumn("label", posterior("votes"))
    sample = materialize(sample, "sample")
    lexicon_terms = " ".join(lfs.lexicons.values()).split()
    terms = list(
        dict.fromkeys(
            lexicon_terms + select_predictive_terms(sample, _MIN_FEATURE_PRECISION)
        )
    )
    # Mined lexicons were fit on these same documents, so drop their votes to avoid label leakage.
    sample = sample.withColumn(
        "votes", F.filter("votes", lambda lf_index: lf_index >= n_mined)
    )
    prior_weights = np.where(np.arange(n_lfs) < n_mined, 0, label_model.evidence)
    classifier = _fit_classifier(TermMatrix(sample, terms, n_lfs), prior_weights)
    return ToxicityModel(lfs, label_model, terms, *classifier)


def _fit_classifier(
    matrix: TermMatrix, prior_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels, with an L1 penalty that favours few, frequent terms.

    Term weights are fitted first, because the labels derive from the votes and a joint fit would
    leave the terms no signal. The LF weights (the trailing features) are then initialized to
    ``prior_weights`` and regularized towards them.

    Weights are non-negative, so one word cannot offset another. A non-toxic pseudo-observation with
    no terms keeps the bias finite, and negative for empty input.
    """

    def optimize(
        initial_weights: np.ndarray, initial_bias: np.ndarray, trainable: np.ndarray
    ) -> list[np.ndarray]:
        def compute_gradients(
            weights: np.ndarray, bias: np.ndarray
        ) -> list[np.ndarray]:
            errors = sigmoid(bias + matrix.sum_by_row(weights.clip(0))) - matrix.labels
            grads = matrix.sum_by_term(errors) + _L1_PENALTY * np.sign(
                weights - initial_weights
            )
            return [
                grads * (trainable & ((weights > 0) | (grads < 0))),
                errors.sum() + sigmoid(bias),
            ]

        return adam(
            [initial_weights, initial_bias],
            compute_gradients,
            _STEPS,
            _LEARNING_RATE,
            _ADAM_BETA2,
        )

    is_term = np.arange(matrix.n_terms) < matrix.n_terms - len(prior_weights)
    weights, bias = optimize(np.zeros(matrix.n_terms), np.zeros(1), is_term)
    weights, bias = optimize(np.append(weights[is_term], prior_weights), bias, ~is_term)
    return weights.clip(0), bias.item()
