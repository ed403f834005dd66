"""BagMinHash (Ertl, 2018): components collide with probability equal to weighted Jaccard similarity.

Weights are discretised into unit levels 1, 2, 3 and so on, which is exact for counts. Each element
has a Poisson process on each level. Every point is assigned to a random component, which keeps its
earliest point among the levels within the bag's weights. Two bags collide exactly when the earliest
point of their union lies on a level they share, so the estimate is unbiased.

To avoid iterating over levels, they are grouped as the leaves of binary trees over 1, 2-3, 4-7 and
so on. Each root samples the points of all its leaves as one higher-rate process, and random bits
assign each point to a leaf. A process stops once it reaches the signature's maximum, since it can
no longer lower any component.
"""

from __future__ import annotations

import math

import numpy as np

from yieldline.llm import arrays

# Arrival times are integers so that their sums do not depend on how the bags are batched.
_TICKS_PER_UNIT = float(1 << 44)
_MAX_TICKS = np.iinfo(np.int64).max
_HALF_WORD_BITS = np.uint64(32)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute a ``size``-component signature per bag of distinct element hashes and counts."""
    signatures = np.full((len(bounds) - 1, size), _MAX_TICKS)
    n_trees = np.frexp(weights)[1]
    element = np.repeat(np.arange(len(elements)), n_trees)
    depth = arrays.concat_ranges(0, n_trees)
    bag = arrays.parent_indices(bounds)[element]
    n_leaves = 1 << depth
    seed = arrays.rehash(elements[element], depth)
    leaf_limit = weights[element] - n_leaves + 1

    # Each step samples about as many points per bag as it takes to fill all components.
    points_per_leaf = (
        size * (math.log(size) + 1) / np.maximum(arrays.sums(weights, bounds), 1)
    )
    points_per_step = np.ceil(points_per_leaf[bag] * n_leaves).astype(np.int64)
    active = np.arange(len(seed))
    last_times = np.zeros(len(seed), np.int64)
    step = 0
    while len(active):
        counts = points_per_step[active]
        tree = np.repeat(active, counts)
        point_bounds = arrays.sizes_to_offsets(counts)
        random_bits = arrays.rehash(
            seed[tree], arrays.concat_ranges(step * counts, counts)
        )
        uniform = ((random_bits >> _HALF_WORD_BITS).view(np.int64) + 0.5) / 2**32
        elapsed = arrays.sizes_to_offsets(
            np.log(uniform) * -_TICKS_PER_UNIT / n_leaves[tree]
        )
        arrival_times = elapsed[1:] + np.repeat(
            last_times - elapsed[point_bounds[:-1]], counts
        )

        leaf = arrays.mix64(random_bits).view(np.int64) & (n_leaves[tree] - 1)
        component = (random_bits.astype(np.uint32).astype(np.int64) * size) >> 32
        valid_times = np.where(leaf < leaf_limit[tree], arrival_times, _MAX_TICKS)
        np.minimum.at(signatures.reshape(-1), bag[tree] * size + component, valid_times)

        last_times = arrival_times[point_bounds[1:] - 1]
        can_improve = last_times < signatures.max(axis=1)[bag[active]]
        active = active[can_improve]
        last_times = last_times[can_improve]
        step = step + 1
    return signatures
