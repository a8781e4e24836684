"""Unsupervised estimation of customer match probabilities from agreement patterns.

This is the Fellegi-Sunter record linkage model with two latent variables instead of one: whether
the records refer to the same person, and whether they refer to the same vehicle. With a single
variable, the three vehicle identifiers would outweigh the name and merge every seller with their
buyer.

Spark counts the pairs per pattern. There are at most `NUM_PATTERNS` counts regardless of data size,
so expectation-maximisation runs on them directly.
"""

import math

import numpy as np

MISSING, DIFFERENT, CLOSE, EQUAL = -1, 0, 1, 2
NAME_LEVELS = 11

FIELDS = ("name", "registration", "chassis", "engine", "branch")
_LEVELS_PER_FIELD = (NAME_LEVELS, 3, 3, 3, 3)
NUM_PATTERNS = math.prod(num_levels + 1 for num_levels in _LEVELS_PER_FIELD)

# Latent classes, in order: different person and vehicle, same vehicle only, same person only,
# same person and vehicle.
_SAME_PERSON_MASK = np.array([False, False, True, True])
_SAME_VEHICLE_MASK = np.array([False, True, False, True])

# For each field, classes with the same group id share a distribution. Typos in a person's name
# don't depend on the vehicle, and typos in a vehicle's identifiers don't depend on the policyholder.
_VEHICLE_PARAM_GROUPS = np.array([0, 1, 0, 1])
_TIED_PARAM_GROUPS = (
    np.array([0, 1, 2, 2]),
    _VEHICLE_PARAM_GROUPS,
    _VEHICLE_PARAM_GROUPS,
    _VEHICLE_PARAM_GROUPS,
    np.arange(4),
)

_NON_MATCH_QUANTILE = 0.99
_PSEUDO_COUNT = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


def estimate_match_probability(
    patterns: np.ndarray, candidate_counts: np.ndarray, random_counts: np.ndarray
) -> np.ndarray:
    """Estimate the same-person probability for each pattern (a row of levels in `FIELDS` order).

    `candidate_counts` and `random_counts` count the candidate pairs and randomly sampled pairs per
    pattern. Random pairs give the expected name similarity of a vehicle's successive policyholders.
    """
    one_hot = [
        patterns[:, [field_idx]] == np.arange(num_levels)
        for field_idx, num_levels in enumerate(_LEVELS_PER_FIELD)
    ]
    random_name_counts = _taper_counts(random_counts @ one_hot[0] + _PSEUDO_COUNT)
    posterior = _initialise_class_probabilities(patterns)
    for _ in range(_MAX_ITERATIONS):
        weights = posterior * candidate_counts[:, None]
        log_joint = np.log(_normalise(weights.sum(axis=0) + _PSEUDO_COUNT))
        for field_idx, param_groups in enumerate(_TIED_PARAM_GROUPS):
            counts = (param_groups[:, None] == param_groups) @ (
                weights.T @ one_hot[field_idx]
            )
            if FIELDS[field_idx] == "name":
                counts = _constrain_name_counts(counts, random_name_counts)
            log_joint = (
                log_joint
                + one_hot[field_idx] @ np.log(_normalise(counts + _PSEUDO_COUNT)).T
            )
        previous_posterior = posterior
        posterior = _normalise(np.exp(log_joint))
        if np.allclose(previous_posterior, posterior, atol=_TOLERANCE):
            break
    return posterior[:, _SAME_PERSON_MASK].sum(axis=1)


def _constrain_name_counts(
    counts: np.ndarray, random_name_counts: np.ndarray
) -> np.ndarray:
    """Constrain each class's name similarity distribution to prevent label switching.

    Unrelated pairs with similar names have a unimodal distribution. Different policyholders of the
    same vehicle follow the random-pair distribution. Same-person pairs must be more similar than
    nearly all random pairs.
    """
    unrelated_counts, _, *same_person_counts = counts
    counts_below = np.cumsum(random_name_counts) - random_name_counts
    is_above_cutoff = (
        counts_below >= _NON_MATCH_QUANTILE * random_name_counts[:-1].sum()
    )
    return np.array(
        [
            _taper_counts(unrelated_counts + _PSEUDO_COUNT),
            random_name_counts,
            *(same_person_counts * is_above_cutoff),
        ]
    )


def _taper_counts(counts: np.ndarray) -> np.ndarray:
    """Cap the counts so that the tail after the peak is log-concave and non-increasing."""
    log_counts = np.log(counts)
    peak = np.argmax(log_counts[:-1])
    log_counts[peak + 1 :] = log_counts[peak] + np.cumsum(
        np.minimum.accumulate(np.diff(log_counts[peak:]))
    )
    return np.exp(log_counts)


def _initialise_class_probabilities(patterns: np.ndarray) -> np.ndarray:
    """Initialise class probabilities from name similarity and any exact vehicle identifier match."""
    same_person_prob = (patterns[:, [0]] / (NAME_LEVELS - 1)) ** 4
    is_same_vehicle = (patterns[:, 1:4] == EQUAL).any(axis=1, keepdims=True)
    return np.where(_SAME_PERSON_MASK, same_person_prob, 1 - same_person_prob) * (
        _SAME_VEHICLE_MASK == is_same_vehicle
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
