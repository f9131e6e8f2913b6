"""In-memory balanced sampling with the cube method (Deville and Tillé, 2004), for two balancing variables."""

import numpy as np

LANDING_UNITS = 14
"""Undecided unit count that ends the flight phase: few enough to enumerate all outcomes, enough to balance closely."""

_TOLERANCE = 1e-12
_SECOND_TOTAL_WEIGHT = 0.02


def undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but ``LANDING_UNITS`` probabilities to 0 or 1, preserving ``probabilities @ balancing_vars``.

    Any three units have a direction in the null space of the two constraints. Each iteration moves disjoint triples
    along their directions until one unit in each is decided. The sign of the step is drawn so that every unit's
    expected inclusion probability is unchanged. The second column of ``balancing_vars`` must be positive.
    """
    probabilities = probabilities.copy()
    while len(undecided := undecided_indices(probabilities)) > LANDING_UNITS:
        triples = rng.permutation(undecided)[
            : 3 * min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        ].reshape(-1, 3)
        current = probabilities[triples]
        direction = _null_directions(balancing_vars[triples])
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray:
    """Round the units left after the flight phase to minimize the error in both totals, prioritizing the first."""
    undecided = undecided_indices(probabilities)
    if not len(undecided):
        return probabilities
    outcomes = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = (
        (outcomes - probabilities[undecided])
        @ balancing_vars[undecided]
        / np.maximum(balancing_vars[undecided].mean(axis=0), 1)
    )
    rounded = probabilities.copy()
    rounded[undecided] = outcomes[np.argmin(np.abs(errors) @ [1, _SECOND_TOTAL_WEIGHT])]
    return rounded


def _null_directions(balancing_vars: np.ndarray) -> np.ndarray:
    first = balancing_vars[..., 0]
    second = balancing_vars[..., 1]
    direction = np.cross(first, second)
    # If the constraints are collinear, shifting probability between two of the units preserves both.
    fallback = np.column_stack([second[:, 1], -second[:, 0], np.zeros(len(second))])
    return np.where(direction.any(axis=1, keepdims=True), direction, fallback)


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step that keeps each triple inside the unit cube."""
    with np.errstate(divide="ignore"):
        return (
            np.where(direction > 0, 1 - probabilities, probabilities)
            / np.abs(direction)
        ).min(axis=1)
