"""Document quality scoring with pooled word vectors and a small, calibrated neural network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shopwright.llm.calibration import calibration_mask, fit_temperature, sigmoid
from shopwright.llm.corpus import sample_texts, resolve_labels
from shopwright.llm.descent import adam
from shopwright.llm.random_indexing import WORD_ROWS, WordVectors, learn_word_vectors
from shopwright.llm.tasks import map_texts

# Dropping a good document costs more than keeping a bad one.
MIN_QUALITY = 0.3

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class Network:
    """A feed-forward network with one ReLU hidden layer and a single output logit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy plus weight decay, in field order."""
        hidden = self.hidden(features)
        errors = (sigmoid(self.logits(features)) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            features.T @ hidden_errors + _WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(0),
            hidden.T @ errors + _WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality, or 0 if it is null or has no words.

        Long texts are not truncated, and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = self.vectors.pool(texts)
            scores = sigmoid(
                self.network.logits(features) / self.temperature
            ) * features.any(1)
            # Round off floating-point noise: matrix products vary slightly with batch size.
            return pa.array(scores.round(9))

        return map_texts(text, lambda: score_batch, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 15_000,
    hidden_units: int = 32,
    steps: int = 3000,
    word_rows: int = WORD_ROWS,
) -> QualityModel:
    """Train word vectors on all documents, and the network on at most ``max_rows`` of them.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). Null labels and ids are
    ignored, and duplicate ids resolve to their highest label. A fifth of the sample is held out for
    temperature scaling. Other columns are ignored. With no rows or no labels, any text with words
    scores 0.5. Increase ``word_rows`` to reduce hash collisions in a large vocabulary.
    """
    vectors = learn_word_vectors(docs, word_rows)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(vectors.pool(texts)))

    sample = sample_texts(docs, resolve_labels(docs, labels), max_rows)
    sample = sample.withColumn(
        "text", map_texts("text", lambda: extract_features, "array<double>")
    )
    table = sample.toArrow().sort_by("doc_id")
    n_features = vectors.pool(pa.array([""])).shape[1]
    features = (
        table["text"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = (table["label"].to_numpy() > 0).astype(np.int64)

    is_holdout = calibration_mask(targets)
    network = _fit_network(
        features[~is_holdout], targets[~is_holdout], hidden_units, steps
    )
    logits = network.logits(features[is_holdout])
    temperature = fit_temperature(np.outer(logits, [0, 1]), targets[is_holdout])
    return QualityModel(vectors, network, temperature)


def _fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int
) -> Network:
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(size=(features.shape[1], hidden_units)) / np.sqrt(hidden_units),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]

    def compute_gradients(*params: np.ndarray) -> list[np.ndarray]:
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        return Network(*params).gradients(
            features[batch_indices], labels[batch_indices]
        )

    return Network(
        *adam(weights, compute_gradients, steps if len(labels) else 0, _LEARNING_RATE)
    )
