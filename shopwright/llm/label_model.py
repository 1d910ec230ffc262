"""Generative label model that combines noisy labelling functions (voters) into probabilistic labels.

Based on Ratner et al., "Data Programming" (2016). Each voter fires or abstains conditional on a
latent class, and may also depend on one other voter. These dependencies form the tree that
maximizes mutual information given the class (Chow and Liu, 1968), which largely avoids
double-counting correlated voters.

The model is fitted by expectation maximization (EM). Each iteration needs only the per-class
co-occurrence counts of voter pairs. These are additive across partitions, so the fit scales to many
voters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwright.functions.sql import aliased_columns
from shopwright.llm.calibration import softmax
from shopwright.llm.tasks import Batches, map_batches
from shopwright.llm.terms import to_coo
from shopwright.runtime import materialize

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-5
# Pseudo-count of documents per class, in which voters fire at their marginal rates.
_SMOOTHING = 1.0
# One pseudo-vote per voter, split by class, so a voter that never fired is assumed to be accurate.
_CLASS_PROBABILITY_PRIOR = np.array([0.1, 0.9])
# Run EM on the driver up to this many votes across distinct patterns, to avoid Spark job overhead.
_LOCAL_VOTES = 1 << 20

# Maps a vote matrix to each row's probability of class 1.
ResponsibilityFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """``rates[c, v, p]`` is the firing rate of voter ``v`` given class ``c`` and parent vote ``p``.

    ``parents`` is -1 for root voters. ``accuracies`` holds the probability of class 1 given that a
    voter fires, and ``evidence`` the resulting increase in log-odds. ``correlations`` holds the
    within-class correlations between voters.
    """

    priors: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    evidence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of a binary vote matrix."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(2)
        return softmax(log_likelihoods.T + np.log(self.priors))[:, 1]


def vote_matrix(votes: pa.ListArray, n_voters: int) -> np.ndarray:
    """Convert lists of the voters that fired to a binary indicator matrix."""
    matrix = np.zeros((len(votes), n_voters), np.int8)
    matrix[to_coo(votes)] = 1
    return matrix


def fit_label_model(docs_df: DataFrame, n_voters: int) -> LabelModel:
    """Fit the model to the ``votes`` of all documents, some of which may have a ``label``.

    Labelled documents determine what the latent class means, so unlabelled ones are downweighted to
    at most the same total weight. With no labels, class 1 is initialized to the documents where any
    voter fired, and the voters are first fitted as independent. Otherwise the dependencies alone
    could explain all agreement between voters.
    """
    patterns_df = materialize(
        docs_df.groupBy("votes", "label").agg(*aliased_columns(n="count(*)")),
        "patterns",
    )
    run_on_driver = patterns_df.count() * n_voters <= _LOCAL_VOTES
    count_labelled, count_unlabelled = (
        _make_cooccurrence_counter(
            patterns_df.filter(f"label IS {null_check}"), n_voters, run_on_driver
        )
        for null_check in ("NOT NULL", "NULL")
    )
    labelled_counts = count_labelled(None)
    initial_counts = count_unlabelled(partial(np.max, axis=1, initial=0))
    n_labelled = labelled_counts[:, -1, -1].sum()
    unlabelled_weight = (
        min(1, n_labelled / max(initial_counts[:, -1, -1].sum(), 1))
        if n_labelled
        else 1
    )

    def run_em(model: LabelModel, fit_dependencies: bool) -> LabelModel:
        for _ in range(_MAX_ITERATIONS):
            expected_counts = labelled_counts + unlabelled_weight * count_unlabelled(
                model.posterior
            )
            previous_model = model
            model = _m_step(expected_counts, fit_dependencies)
            if np.allclose(
                previous_model.rates, model.rates, rtol=0, atol=_CONVERGENCE_TOLERANCE
            ):
                break
        return model

    initial_model = (
        _m_step(labelled_counts, True)
        if n_labelled
        else run_em(_m_step(initial_counts, False), False)
    )
    return run_em(initial_model, fit_dependencies=True)


def _make_cooccurrence_counter(
    patterns_df: DataFrame, n_voters: int, run_on_driver: bool
) -> Callable[..., np.ndarray]:
    """Return a function that sums :func:`_count_cooccurrences` on the driver or the executors."""
    shape = (2, n_voters + 1, n_voters + 1)
    if run_on_driver:
        local_batches = patterns_df.toArrow().to_batches()
        return lambda responsibility_fn: _count_cooccurrences(
            iter(local_batches), n_voters, responsibility_fn
        ).round(6)

    def count_distributed(
        responsibility_fn: ResponsibilityFunction | None,
    ) -> np.ndarray:
        def count_partition(batches: Batches) -> Batches:
            counts = _count_cooccurrences(batches, n_voters, responsibility_fn).ravel()
            yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})

        totals_df = (
            map_batches(patterns_df, count_partition, "cell long, n double")
            .groupBy("cell")
            .sum("n")
        )
        cell_indices, sums = (
            column.to_numpy() for column in totals_df.toArrow().columns
        )
        return np.bincount(cell_indices, sums, np.prod(shape)).reshape(shape).round(6)

    return count_distributed


def _count_cooccurrences(
    batches: Batches, n_voters: int, responsibility_fn: ResponsibilityFunction | None
) -> np.ndarray:
    """Count, per class and voter pair, the documents where both voters fire.

    An extra voter that always fires is appended last. Documents are weighted between the classes by
    ``responsibility_fn``, or by their labels if it is None.
    """
    counts = np.zeros((2, n_voters + 1, n_voters + 1))
    for batch in batches:
        votes = vote_matrix(batch["votes"], n_voters)
        p_positive = (
            batch["label"].to_numpy()
            if responsibility_fn is None
            else responsibility_fn(votes)
        )
        indicators = np.column_stack([votes, np.ones(len(votes))])
        for class_counts, responsibility in zip(counts, (1 - p_positive, p_positive)):
            class_counts += (
                indicators.T * (batch["n"].to_numpy() * responsibility) @ indicators
            )
    return counts


def _m_step(counts: np.ndarray, fit_dependencies: bool) -> LabelModel:
    """Estimate the most likely model parameters from the output of :func:`_count_cooccurrences`."""
    class_sizes = counts[:, -1, -1]
    vote_counts = counts[:, :-1, -1]
    both = counts[:, :-1, :-1]
    only_first = vote_counts[:, :, None] - both
    only_second = vote_counts[:, None, :] - both
    neither = class_sizes[:, None, None] - only_first - only_second - both
    joint_counts = (
        np.stack([neither, only_second, only_first, both], 3)
        .reshape(*both.shape, 2, 2)
        .clip(0)
    )
    marginal_rates = (vote_counts.sum(0) + 0.5) / (class_sizes.sum() + 1)
    priors = (class_sizes + 1) / (class_sizes.sum() + 2)

    parents = _fit_dependency_forest(
        joint_counts, np.log(class_sizes.sum() + 1) if fit_dependencies else np.inf
    )
    edge_counts = joint_counts[:, parents, np.arange(len(parents))]
    edge_counts[:, parents < 0] = edge_counts[:, parents < 0].sum(2, keepdims=True)
    rates = (edge_counts[..., 1] + _SMOOTHING * marginal_rates[:, None]) / (
        edge_counts.sum(3) + _SMOOTHING
    )

    means = vote_counts / np.maximum(class_sizes, 1e-12)[:, None]
    covariances = both.sum(0) - vote_counts.T @ means
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    correlations = covariances / np.outer(std_devs, std_devs)
    false_pos, true_pos = vote_counts + _CLASS_PROBABILITY_PRIOR[:, None]
    evidence = np.log(true_pos / false_pos * priors[0] / priors[1])
    return LabelModel(
        priors,
        parents,
        rates,
        true_pos / (true_pos + false_pos),
        correlations,
        evidence,
    )


def _fit_dependency_forest(joint_counts: np.ndarray, min_gain: float) -> np.ndarray:
    """Find each voter's parent with Prim's algorithm, weighting edges by log-likelihood gain."""
    totals = joint_counts.sum((3, 4), keepdims=True) + 1e-12
    expected_counts = (
        joint_counts.sum(4, keepdims=True) * joint_counts.sum(3, keepdims=True) / totals
    )
    gains = (
        joint_counts * np.log((joint_counts + 1e-12) / (expected_counts + 1e-12))
    ).sum((0, 3, 4))
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        candidate_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(candidate_gains.argmax(), gains.shape)
        parents[child] = parent if gains[parent, child] > min_gain else -1
        visited[child] = True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])
