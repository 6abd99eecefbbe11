"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on total size and number of units."""

from itertools import count, product

import numpy as np

from magnetide.llm.arrays import mix64

NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-12
_MAX_ATTEMPTS = 8


def select(
    sizes: np.ndarray, probabilities: np.ndarray, seeds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Draw a balanced sample by running the flight and landing phases. Units must be sorted by descending size.

    A very large unit can remain undecided until the landing phase, which then misses the target size by more than
    ``tolerance``. In that case, round the largest unit first, rebalance the others and retry.
    """
    target_size = sizes @ probabilities
    target_count = probabilities.sum()
    outcomes = []
    for _ in range(_MAX_ATTEMPTS):
        outcomes.append(
            run_landing_phase(sizes, run_flight_phase(sizes, probabilities, seeds))
        )
        if (
            abs(sizes @ outcomes[-1] - target_size) <= tolerance
            or len(_undecided_indices(probabilities)) <= NUM_CONSTRAINTS
        ):
            break
        probabilities = _round_largest_unit(sizes, probabilities)
    balanced = [
        outcome
        for outcome in outcomes[1:]
        if abs(outcome.sum() - target_count) < NUM_CONSTRAINTS
    ]
    return min(
        [outcomes[0], *balanced], key=lambda outcome: abs(sizes @ outcome - target_size)
    )


def run_flight_phase(
    sizes: np.ndarray,
    probabilities: np.ndarray,
    seeds: np.ndarray,
    leave: int = NUM_CONSTRAINTS,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``leave`` remain fractional.

    Each step moves triples of units along the null space of both constraints, until one of the three reaches 0 or 1.
    The sign of the step is drawn to preserve each unit's expectation; ``sum(p)`` and ``sum(p * size)`` are invariant.
    Units must be sorted by descending size. Each triple has two large units and a small one, so large units are
    decided early and small ones are left for the landing phase.
    """
    probabilities = probabilities.copy()
    for step in count():
        undecided = _undecided_indices(probabilities)
        if len(undecided) <= max(leave, NUM_CONSTRAINTS):
            return probabilities
        triple_ids = np.arange(max(1, len(undecided) // 16))
        triples = undecided[
            np.stack([2 * triple_ids, 2 * triple_ids + 1, -1 - triple_ids], axis=1)
        ]
        direction = (
            sizes[triples[:, [1, 2, 0]]] - sizes[triples[:, [2, 0, 1]]]
        ).astype(float)
        direction[~direction.any(axis=1)] = 1, -1, 0
        current = probabilities[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        draws = (
            mix64(
                mix64(seeds[triples[:, 0]] + np.uint64(step))
                + triple_ids.astype(np.uint64)
            )
            / 2.0**64
        )
        updated = (
            current
            + np.where(draws * (forward + backward) < backward, forward, -backward)[
                :, None
            ]
            * direction
        )
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )


def run_landing_phase(sizes: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Round the units left undecided by the flight phase, minimizing the error in total size, then in unit count."""
    undecided = _undecided_indices(probabilities)

    def constraint_errors(outcome: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(outcome) - probabilities[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=constraint_errors
    )
    return rounded


def _undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def _round_largest_unit(sizes: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Round the largest undecided unit and minimally adjust the rest to restore both totals, as far as [0, 1] allows."""
    constraints = np.array([sizes / max(sizes.max(), 1), np.ones(len(sizes))])
    adjusted = probabilities.copy()
    largest = _undecided_indices(adjusted)[0]
    adjusted[largest] = adjusted[largest].round()
    for _ in range(_MAX_ATTEMPTS):
        weighted_constraints = constraints * adjusted * (1 - adjusted)
        multipliers = np.linalg.lstsq(
            weighted_constraints @ constraints.T,
            constraints @ (probabilities - adjusted),
        )[0]
        adjusted = np.clip(adjusted + multipliers @ weighted_constraints, 0, 1)
    return adjusted


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    distance_to_face = np.where(direction > 0, 1 - probabilities, probabilities)
    return 1 / (np.abs(direction) / distance_to_face).max(axis=1)
