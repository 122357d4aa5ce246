"""The cube method of balanced sampling (Deville and Tillé, 2004) with two balancing constraints.

Each unit has a size and an inclusion probability. The flight phase randomly moves probabilities to
0 or 1 along directions that preserve both the expected number of units and their expected total
size. The landing phase rounds the few that remain fractional.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12
_ROUNDING_TOLERANCE = 1e-9


def is_fractional(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities with unchanged expectations, at most ``LANDING_UNITS`` of them fractional.

    For three units, the cross product of their sizes with (1, 1, 1) lies in the null space of both
    constraints. Adjacent units are grouped into triples, and each step moves all triples until one
    unit in each reaches 0 or 1, so the number of steps is logarithmic.
    """
    probs = _snap_to_integers(probs)
    while len(fractional_units := np.flatnonzero(is_fractional(probs))) > LANDING_UNITS:
        num_triples = min(
            len(fractional_units) // 3, len(fractional_units) - LANDING_UNITS
        )
        triples = fractional_units[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples].astype(float), np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        probs[triples] = _snap_to_integers(current + step[:, None] * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left fractional by the flight phase, using exhaustive search.

    Among the roundings within one unit of the expected count, choose the closest to the expected
    total size. Ties are broken by count error, then at random.
    """
    fractional_units = np.flatnonzero(is_fractional(probs))
    candidates = (
        rng.permutation(1 << len(fractional_units))[:, None]
        >> np.arange(len(fractional_units))
        & 1
    )
    deviations = candidates - probs[fractional_units]
    is_feasible = np.abs(deviations.sum(axis=1)) <= 1 + _ROUNDING_TOLERANCE
    errors = np.abs(
        [deviations.sum(axis=1), deviations @ sizes[fractional_units]]
    ).round(6)
    rounded = probs.copy()
    rounded[fractional_units] = candidates[np.lexsort([*errors, ~is_feasible])[0]]
    return rounded


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along ``direction`` that keeps probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _snap_to_integers(probs: np.ndarray) -> np.ndarray:
    rounded = probs.round()
    return np.where(np.abs(probs - rounded) < _ROUNDING_TOLERANCE, rounded, probs)
