"""Forward and forward-backward algorithms for a hidden Markov model, vectorized across sequences."""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from magnetide.llm.arrays import run_ids, concat_ranges, run_offsets

# Added to every expected count so that no sequence has zero probability.
_PSEUDO_COUNT = 0.01

_GROUP_STATES = 3
_EXIT_PROBABILITY = 0.02


class HiddenMarkovModel(NamedTuple):
    """Probabilities or counts, indexed as ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a random model with emissions near the symbol frequencies and nearly block-diagonal transitions.

        This initialization needs few training passes: the small groups of states capture persistent properties, such
        as language, and the states within a group capture word order.
        """
        rng = np.random.default_rng(seed)
        group = np.arange(states) // _GROUP_STATES
        transitions = (group[:, None] == group) * rng.gamma(0.3, size=(states, states))
        transitions = 1000 * (
            transitions / transitions.sum(axis=1, keepdims=True)
            + _EXIT_PROBABILITY / states
        )
        group_noise, state_noise = rng.exponential(size=(2, len(symbol_counts), states))
        return cls(
            np.ones(states),
            transitions,
            (symbol_counts[:, None] + 1) * group_noise[:, group] * state_noise,
        ).normalized()

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> "HiddenMarkovModel":
        """Rebuild a model from the output of ``numpy.vstack(model)``."""
        return cls(rows[0], *np.split(rows[1:], [rows.shape[1]]))

    def normalized(self) -> "HiddenMarkovModel":
        """Normalize the counts into probabilities (the Baum-Welch M-step)."""
        start = self.start + _PSEUDO_COUNT
        transition = self.transition + _PSEUDO_COUNT
        # Weight the pseudo-count by each state's share of the tokens, so that it does not dominate a rare state.
        state_shares = (self.emission.sum(axis=0) + 1) / (
            self.emission.sum() + len(start)
        )
        emission = np.add(
            self.emission, _PSEUDO_COUNT * len(start) * state_shares, order="C"
        )
        return HiddenMarkovModel(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 probability using the scaled forward algorithm. Sequences must be non-empty."""
        sequence_ids, observations, steps = _to_time_major(symbols, lengths)
        scales = np.empty(len(observations))
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (len(lengths), 1))
        for step in steps:
            forward = self.emission.take(observations[step], axis=0)
            forward *= predicted[: len(forward)]
            forward /= np.matmul(forward, ones, out=scales[step])[:, None]
            predicted = forward @ self.transition
        return np.bincount(sequence_ids, np.log10(scales), len(lengths))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> "HiddenMarkovModel":
        """Compute the expected start, transition and emission counts using the forward-backward algorithm."""
        start, transition, emission = (
            np.ascontiguousarray(param, np.float32) for param in self
        )
        _, observations, steps = _to_time_major(symbols, lengths)
        posterior = np.empty((len(observations), len(start)), np.float32)
        history = []
        # Multiplying by a matrix of ones puts a row's sum in each of its columns, which is faster than broadcasting it.
        ones = np.ones_like(transition)
        predicted = np.tile(start, (len(lengths), 1))
        for step in steps:
            likelihoods = emission.take(observations[step], axis=0)
            predicted = predicted[: len(likelihoods)]
            likelihoods /= (likelihoods * predicted) @ ones
            forward = np.multiply(likelihoods, predicted, out=posterior[step])
            predicted = forward @ transition
            history.append((likelihoods, forward))

        transition_sums = np.zeros_like(self.transition)
        transition_t = transition.T.copy()
        backward = np.ones((len(lengths), len(start)), np.float32)
        for (likelihoods, _), (_, forward) in pairwise(reversed(history)):
            num_active = len(likelihoods)
            likelihoods *= backward[:num_active]
            transition_sums += forward[:num_active].T @ likelihoods
            forward[:num_active] *= np.matmul(
                likelihoods, transition_t, out=backward[:num_active]
            )
        emission_counts = np.zeros(emission.shape[::-1], np.float32)
        for state_counts, state_posterior in zip(
            emission_counts, posterior.T, strict=True
        ):
            np.add.at(state_counts, observations, state_posterior)
        start_counts = posterior[: len(lengths)].sum(axis=0, dtype=float)
        return HiddenMarkovModel(
            start_counts, transition_sums * transition, emission_counts.T
        )


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Iterator[slice]]:
    """Reorder tokens by position, longest sequence first, so that each time step is one contiguous slice.

    Returns each token's sequence id and symbol, and the slices. The sequences active at each step are a prefix of
    those active at the previous step.
    """
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, active_counts)]
    observations = symbols[
        run_offsets(lengths)[sequence_ids] + run_ids(active_counts)
    ].astype(np.intp, copy=False)
    return (
        sequence_ids,
        observations,
        starmap(slice, pairwise(map(int, np.append(0, np.cumsum(active_counts))))),
    )
