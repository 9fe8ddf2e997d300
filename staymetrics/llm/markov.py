"""A hidden Markov model over a fixed set of symbols, vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Start with a high self-transition probability: sticky states learn languages and styles quickly.
_INITIAL_SELF_TRANSITION_PROB = 0.97

# Emission prior: average pseudocount per state and symbol, distributed by corpus frequency.
_PRIOR_TOKENS = 0.25


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM with ``initial[state]``, ``transitions[state, next state]``, ``emissions[symbol, state]``.

    Expected counts are stored in one matrix, stacked in order: initial, transitions, emissions.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, frequencies: np.ndarray, n_states: int, seed: int) -> HiddenMarkov:
        """Initialize a model by randomly perturbing the symbol frequencies for each state."""
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), n_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        emissions = _normalize(frequencies[:, None] * noise, axis=0)
        return cls(np.full(n_states, 1 / n_states), transitions, emissions)

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkov:
        """Run the M-step, with smoothing so that no sequence has zero probability."""
        initial, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        prior = _PRIOR_TOKENS * len(frequencies) * frequencies[:, None]
        return cls(
            _normalize(initial[0] + 0.1, axis=0),
            _normalize(transitions + 0.1, axis=1),
            _normalize(emissions + prior, axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each sequence, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, _, scale in self._forward(symbols, offsets, order):
            log_likelihoods[: len(scale)] += np.log10(scale[:, 0])
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step: compute the expected counts with the forward-backward algorithm."""
        n_states = len(self.initial)
        steps = list(
            self._forward(
                symbols, offsets, np.argsort(-np.diff(offsets), kind="stable")
            )
        )
        transition_weights = np.zeros((n_states, n_states))
        weighted_beta = np.zeros((0, n_states))
        for _, emissions, alpha, scale in reversed(steps):
            transition_weights += alpha[: len(weighted_beta)].T @ weighted_beta
            beta = weighted_beta @ self.transitions.T
            # After this in-place update, ``alpha`` holds the posterior state probabilities.
            alpha[: len(beta)] *= beta
            weighted_beta = emissions / scale
            weighted_beta[: len(beta)] *= beta
        observations, _, posteriors, _ = zip(*steps)
        observations, state_posteriors = (
            np.concatenate(observations, dtype=np.int64),
            np.concatenate(posteriors).T,
        )
        emissions = [
            np.bincount(observations, weights, len(self.emissions))
            for weights in state_posteriors
        ]
        initial_counts = posteriors[0].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                np.column_stack(emissions),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the scaled forward algorithm over the sequences still active at each position.

        Yields their symbols, emission probabilities, state probabilities and scale factors.
        """
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.initial[None, :]
        ones = np.ones((len(self.initial), 1))
        for position, n_active in enumerate(active_counts):
            observations = symbols.take(starts[:n_active] + position)
            emissions = self.emissions.take(observations, axis=0)
            alpha = emissions * predicted[:n_active]
            scale = alpha @ ones
            alpha /= scale
            predicted = alpha @ self.transitions
            yield observations, emissions, alpha, scale


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
