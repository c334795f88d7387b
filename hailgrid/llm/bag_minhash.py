"""BagMinHash (Ertl, 2018) signatures for estimating weighted Jaccard similarity.

Weights are integers. Each unit of an element's weight has an independent Poisson process whose
points are assigned to random signature components. Each component stores the earliest arrival time
across the bag's units. The processes form a tree over weight ranges, and a node is expanded only if
its range starts below the element's weight and it has a point early enough to affect the signature.
"""

from typing import NamedTuple

import numpy as np

from hailgrid.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from hailgrid.llm.words import split_words

_MAX_WEIGHT = 2**32
# A bag's initial time horizon leaves a component unfilled with probability about exp(-_SPARE_TIME).
_SPARE_TIME = 2.0
_POINTS_PER_STEP = 100_000


class WeightedSets(NamedTuple):
    """Non-empty weighted bags. Bag `b` holds the distinct `elements[offsets[b]:offsets[b + 1]]`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag to one member per unit of weight, so overlap is a set intersection."""
        unit_indices = concat_ranges(np.zeros_like(self.weights), self.weights).astype(
            np.uint64
        )
        members = np.repeat(self.elements, self.weights) + unit_indices
        return [np.sort(bag) for bag in np.split(members, np.cumsum(self.sizes())[:-1])]


def build_shingle_bags(texts: list[str], width: int) -> WeightedSets:
    """Build a bag of hashed, lowercase `width`-word shingles per text, weighted by frequency.

    A text with fewer words, including an empty text, produces a single shingle of all its words.
    """
    words = split_words([text.lower() for text in texts])
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    rolling_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    n_shingles = np.diff(padded_offsets) - width + 1
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for bag in np.split(shingles, offsets[1:-1]):
        bag.sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
    )


def compute_signatures(bags: WeightedSets, n_components: int) -> np.ndarray:
    """Return one signature row per bag, holding the earliest arrival time of each component.

    Points are generated up to a time horizon. The few bags with an unfilled component are retried
    with a doubled horizon, so the result is the same as if all points had been generated.
    """
    n_points = n_components * (np.log(n_components) + _SPARE_TIME)
    horizons = n_points / bags.sizes()
    n_elements = np.diff(bags.offsets)
    signatures = np.full((len(horizons), n_components), np.inf)
    pending = np.arange(len(horizons))
    while len(pending):
        n_batches = 1 + len(pending) * n_points // _POINTS_PER_STEP
        for batch in np.array_split(pending, n_batches):
            indices = concat_ranges(bags.offsets[batch], n_elements[batch])
            bag_ids = batch[lengths_to_segment_ids(n_elements[batch])]
            units = _find_units_before_horizon(
                bags.elements[indices], bags.weights[indices], bag_ids, horizons
            )
            _record_points(*units, horizons, signatures)
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        horizons *= 2
    return signatures


def _find_units_before_horizon(
    elements: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag id, first arrival time and RNG state of each weight unit within the horizon.

    A node's first point is assigned to one of its two children with probability proportional to
    their widths, and the other child's process restarts from that time. Low ranges are split off
    first because most weights are 1.
    """
    states = mix64(elements)
    times = _exponential(states) / _MAX_WEIGHT
    lows = np.zeros_like(weights)
    highs = np.full_like(weights, _MAX_WEIGHT)
    units = [(bag_ids[:0], times[:0], states[:0])]
    while len(states):
        splits = np.minimum(2 * lows + 1, (lows + highs) >> 1)
        draws = mix64(states)
        states = mix64(draws)
        in_lower = _uniform(draws) * (highs - lows) < splits - lows
        wait = _exponential(states)
        limits, children = horizons[bag_ids], []
        for side, (low, high) in enumerate([(lows, splits), (splits, highs)]):
            arrivals = np.where(in_lower != side, times, times + wait / (high - low))
            active = np.flatnonzero((arrivals <= limits) & (low < weights))
            state = mix64(states[active] + np.uint64(side))
            children.append(
                (
                    bag_ids[active],
                    arrivals[active],
                    state,
                    weights[active],
                    low[active],
                    high[active],
                )
            )
        nodes = [np.concatenate(column) for column in zip(*children)]
        is_unit = nodes[-1] - nodes[-2] == 1
        units.append(tuple(column[is_unit] for column in nodes[:3]))
        bag_ids, times, states, weights, lows, highs = (
            column[~is_unit] for column in nodes
        )
    return tuple(np.concatenate(column) for column in zip(*units))


def _record_points(
    bag_ids: np.ndarray,
    times: np.ndarray,
    states: np.ndarray,
    horizons: np.ndarray,
    signatures: np.ndarray,
) -> None:
    n_components = signatures.shape[1]
    while len(states):
        components = (_uniform(states) * n_components).astype(np.int64)
        np.minimum.at(
            signatures.reshape(-1), bag_ids * n_components + components, times
        )
        states = mix64(states)
        times = times + _exponential(states)
        active = np.flatnonzero(times <= horizons[bag_ids])
        bag_ids = bag_ids[active]
        times = times[active]
        states = mix64(states[active])


def _uniform(states: np.ndarray) -> np.ndarray:
    return ((states >> 12).view(np.int64) + 0.5) * 2.0**-52


def _exponential(states: np.ndarray) -> np.ndarray:
    return -np.log(_uniform(states))
