"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

The softmax only compares languages seen in training, so it can be overconfident on text in an
unknown language. A prediction is therefore also rejected if too many of the text's subwords are
rare in the predicted language. Both thresholds are fitted on held-out calibration rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from shopwright.llm.arrays import expand_rows, lengths_to_offsets, row_sums
from shopwright.llm.calibration import calibration_mask, fit_temperature, softmax
from shopwright.llm.corpus import sample_texts, resolve_labels
from shopwright.llm.tasks import map_texts
from shopwright.llm.words import code_points, normalize_texts, split_words
from shopwright.runtime import inline_table

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_NO_SUBWORD = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LOGIT_UNIT = 2.0**-16
_BAG_SCHEMA = "struct<buckets: array<int>, shares: array<float>>"
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, accepted: boolean, novelty: double>"
)
# A language's most frequent subwords count as common up to this cumulative frequency.
_COMMON_SUBWORD_COVERAGE = 0.99
# Fraction of calibration rows that may exceed the novelty threshold before the margin is added.
_OUTLIER_FRACTION = 0.01
_PROBABILITY_THRESHOLDS = 0.5, 0.6, 0.7, 0.8
_NOVELTY_MARGIN = 0.1

SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """``logits`` holds each subword's embedding multiplied by the output layer, in fixed point.

    Both layers are linear, so averaging these rows is equivalent to averaging the embeddings first.
    ``unusual`` masks the subwords that are rare in each language, and ``max_novelty`` is the
    maximum fraction of rare subwords allowed in a long text in that language.
    """

    languages: list[str]
    logits: np.ndarray
    temperature: float
    unusual: np.ndarray
    min_probability: float
    max_novelty: np.ndarray

    def predict(
        self, text: Column | str, min_probability: float | None = None
    ) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (probability), ``accepted`` and ``novelty``.

        A text is accepted if its score exceeds ``min_probability`` (default: the fitted threshold)
        and its fraction of rare subwords is below the language's novelty threshold. That threshold
        is raised by two standard errors to avoid penalizing short texts.

        Null texts and texts without letters return ``und`` with score 0, as do all texts if the
        model has no languages. Long texts are not truncated, identical texts get identical results,
        and ties resolve to the first language.
        """
        min_score = self.min_probability if min_probability is None else min_probability

        def predict_batch(texts: pa.Array) -> pa.Array:
            language_ids, scores, novelty, n_words = self._best(texts)
            threshold = np.append(self.max_novelty, 0)[language_ids]
            threshold = threshold + 2 * np.sqrt(
                threshold * (1 - threshold) / np.maximum(n_words, 1)
            )
            accepted = (scores > min_score) & (
                novelty < np.minimum(threshold, 1 - _NOVELTY_MARGIN)
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
            fields = {
                "lang_pred": labels,
                "score": scores,
                "accepted": accepted,
                "novelty": novelty,
            }
            return pa.record_batch(fields).to_struct_array()

        return map_texts(text, lambda: predict_batch, _PREDICTION_SCHEMA)

    def _best(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's top language index, probability, novelty and word count."""
        words = split_words(normalize_texts(texts))
        n_languages = len(self.languages)
        if not n_languages:
            return np.zeros(len(texts), int), *np.zeros((2, len(texts))), words.counts
        buckets, offsets = _hash_subwords(words.distinct)

        def gather_features(span: slice) -> np.ndarray:
            return np.hstack(
                [table.take(buckets[span], 0) for table in (self.logits, self.unusual)]
            )

        word_sums = np.column_stack(
            [row_sums(gather_features, offsets, 2 * n_languages), np.diff(offsets)]
        )
        text_sums = row_sums(
            lambda span: word_sums.take(words.ids[span], 0),
            words.offsets,
            2 * n_languages + 1,
        )
        logits, novelties = np.hsplit(
            text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1), 2
        )
        probabilities = softmax(logits * _LOGIT_UNIT / self.temperature)

        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.arange(len(texts)), probabilities.argmax(1)
        metrics = (
            probabilities[best_idx] * has_letters,
            novelties[best_idx] * has_letters,
        )
        return np.where(has_letters, best_idx[1], n_languages), *metrics, words.counts


def train_language_model(
    docs_df: DataFrame,
    max_rows: int = 4000,
    dimensions: int = 16,
    epochs: int = 8,
    learning_rate: float = 2.0,
) -> LanguageModel:
    """Train on the untruncated ``text`` and the ``lang`` of at most ``max_rows`` documents.

    The sample is balanced across languages where the data permits; allow a few hundred rows per
    language. One fifth is held out to calibrate the probabilities and rejection thresholds. Rows
    with no id, language or words are skipped, rows are deduplicated by id, and other columns are
    ignored. Empty input produces a model with no languages.
    """
    sample_df = sample_texts(docs_df, _balance_languages(docs_df, max_rows), max_rows)
    bags = sample_df.select(
        "doc_id",
        "label",
        map_texts("text", lambda: _build_subword_bags, _BAG_SCHEMA).alias("bag"),
    )
    table = bags.select("doc_id", "label", "bag.*").toArrow()
    rows = np.argsort(table["doc_id"].to_numpy())
    rows = rows[pc.list_value_length(table["buckets"]).to_numpy()[rows] > 0]
    languages, labels = np.unique(table["label"].to_numpy()[rows], return_inverse=True)
    examples = [
        (
            table["buckets"][row].values.to_numpy(),
            table["shares"][row].values.to_numpy(),
        )
        for row in rows
    ]

    is_calibration = calibration_mask(labels)
    rng = np.random.default_rng(0)
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(~is_calibration)) for _ in range(epochs)]
    )
    output_weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    logits = _fit_sgd(
        [(examples[row], labels[row]) for row in order], output_weights, learning_rate
    )

    calibration_logits = [
        examples[row][1] @ logits[examples[row][0]]
        for row in np.flatnonzero(is_calibration)
    ]
    temperature = fit_temperature(np.array(calibration_logits), labels[is_calibration])
    fixed_point_logits = np.rint(logits / _LOGIT_UNIT).astype(np.int32)
    probabilities = [softmax(row / temperature) for row in calibration_logits]
    min_probability = _fit_min_probability(probabilities, labels[is_calibration])

    is_rare = np.ones(logits.shape, bool)
    max_novelty = np.ones(len(languages))
    for language in range(len(languages)):
        splits = (
            np.flatnonzero((labels == language) & split)
            for split in (~is_calibration, is_calibration)
        )
        bags = ([examples[row] for row in split] for split in splits)
        is_rare[:, language], max_novelty[language] = _fit_novelty(*bags)
    rejection_params = is_rare, min_probability, max_novelty
    return LanguageModel(
        list(languages), fixed_point_logits, temperature, *rejection_params
    )


def _fit_min_probability(probabilities: list[np.ndarray], labels: np.ndarray) -> float:
    """Select the threshold that maximizes correct minus incorrect accepted predictions."""
    outcomes = [
        (row.max(), row.argmax() == label) for row, label in zip(probabilities, labels)
    ]

    def count_net_correct(threshold: float) -> int:
        return sum(
            1 if is_correct else -1
            for score, is_correct in outcomes
            if score > threshold
        )

    return max(_PROBABILITY_THRESHOLDS, key=count_net_correct)


def _fit_novelty(
    training_bags: list[SubwordBag], calibration_bags: list[SubwordBag]
) -> tuple[np.ndarray, float]:
    """Return a language's rare-subword mask and a novelty threshold calibrated on its texts."""
    mass = np.zeros(_NO_SUBWORD)
    for buckets, frequencies in training_bags:
        mass[buckets] += frequencies
    sorted_mass = np.sort(mass)[::-1]
    is_rare = (
        mass
        < sorted_mass[
            np.searchsorted(sorted_mass.cumsum(), _COMMON_SUBWORD_COVERAGE * mass.sum())
        ]
    )
    novelties = [
        frequencies @ is_rare[buckets] for buckets, frequencies in calibration_bags
    ] or [1]
    return is_rare, min(
        np.quantile(novelties, 1 - _OUTLIER_FRACTION) + _NOVELTY_MARGIN, 1
    )


def _balance_languages(docs_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``doc_id`` and language ``label`` pairs, with an equal row quota per language."""
    labels_df = resolve_labels(docs_df, docs_df.selectExpr("doc_id", "lang AS label"))
    counts_df = labels_df.groupBy("label").count()
    count_rows = counts_df.limit(max_rows + 1).collect()
    if len(count_rows) > max_rows:
        raise ValueError(f"there are more languages than max_rows={max_rows}")
    quota = max_rows // max(len(count_rows), 1)
    # Downsample each language to about twice its quota to keep the window partitions small.
    with_counts_df = labels_df.join(
        broadcast(inline_table(docs_df.sparkSession, count_rows, counts_df.schema)),
        "label",
    )
    downsampled_df = with_counts_df.filter(
        f"pmod(xxhash64(doc_id), count) < {2 * quota + 20}"
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"))
    )
    return (
        downsampled_df.withColumn("place", row_number)
        .filter(f"place <= {quota}")
        .select("doc_id", "label")
    )


def _fit_sgd(
    examples: list[tuple[SubwordBag, int]],
    output_weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Run SGD with one document per step and return the embeddings times the output weights.

    Embeddings are initialized to zero, so subwords unseen in training do not favour any language.
    """
    embeddings = np.zeros((_NO_SUBWORD, len(output_weights)), np.float32)
    for step, ((buckets, frequencies), language) in enumerate(examples):
        subword_embeddings = embeddings[buckets]
        doc_embedding = frequencies @ subword_embeddings
        error = softmax(doc_embedding @ output_weights)
        error[language] -= 1
        error *= learning_rate * (1 - step / len(examples))
        # Normalize the update so the change in a document's logits is independent of its length.
        update = (
            output_weights @ error / (frequencies @ frequencies * len(output_weights))
        )
        embeddings[buckets] = subword_embeddings - np.outer(frequencies, update)
        output_weights = output_weights - np.outer(doc_embedding, error) / len(
            output_weights
        )
    return embeddings @ output_weights


def _build_subword_bags(texts: pa.Array) -> pa.Array:
    """Return each text's subword hash buckets and their relative frequencies."""
    words = split_words(normalize_texts(texts))
    buckets, offsets = _hash_subwords(words.distinct)
    bags = {"buckets": [], "shares": []}
    for start, stop in pairwise(words.offsets):
        word_ids, word_counts = np.unique(words.ids[start:stop], return_counts=True)
        word_idx, positions = expand_rows(offsets, word_ids)
        unique_buckets, bucket_idx = np.unique(buckets[positions], return_inverse=True)
        counts = np.bincount(bucket_idx, word_counts[word_idx])
        bags["buckets"].append(unique_buckets.astype(np.int32))
        bags["shares"].append((counts / counts.sum()).astype(np.float32))
    return pa.record_batch(bags).to_struct_array()


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each space-padded word's character 2- to 4-grams and return the buckets and offsets."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = code_points(f" {'  '.join(words.to_pylist())} ")[: lengths.sum()]
    word_offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(word_offsets[1:], lengths) - np.arange(len(padded))
    buckets = np.empty((len(padded), _MAX_SUBWORD_LENGTH - 1), np.uint32)
    hashes = padded * _HASH_MULTIPLIER
    for size in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(padded, 1 - size)
        ) * _HASH_MULTIPLIER
        buckets[:, size - 2] = np.where(
            remaining_chars >= size, hashes >> (32 - _BUCKET_BITS), _NO_SUBWORD
        )
    counts = sum(
        np.maximum(lengths - size + 1, 0) for size in range(2, _MAX_SUBWORD_LENGTH + 1)
    )
    return buckets[buckets != _NO_SUBWORD], lengths_to_offsets(counts)
