"""Multiset signatures whose per-slot collision probability is the weighted Jaccard similarity.

Implements BagMinHash (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018) for
integer weights. Each element has a unit-rate Poisson process for each weight level 1, 2, 3 and so
on, whose points are assigned to random slots. A slot holds the earliest point among the levels that
the multiset covers. Points depend only on element and level, which makes the estimate unbiased.

The levels are not visited individually. They are the leaves of a tree whose top nodes are the
ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. A node runs one process at the combined rate of its
leaves, and each point is routed to a leaf using one random bit per split. A process terminates as
soon as it passes the maximum arrival time across the signature's slots.
"""

import math
from collections.abc import Sequence

import numpy as np

from scene_ledger.llm.hashing import GOLDEN_RATIO_64, mix, concat_ranges

# A non-empty array of distinct 64-bit elements, and their weights.
Multiset = tuple[np.ndarray, np.ndarray]

# Minimum total points per pass. When few processes remain, each draws several points.
_POINTS_PER_PASS = 4096


def compute_signatures(multisets: Sequence[Multiset], num_slots: int) -> np.ndarray:
    """Return one signature of length `num_slots` per multiset, each independent of the others."""
    elements, weights = map(np.concatenate, zip(*multisets))
    depths = np.frexp(weights - 1)[1] + 1
    set_ids = (
        np.arange(len(multisets))
        .repeat([len(members) for members, _ in multisets])
        .repeat(depths)
    )
    node_ids = concat_ranges(np.zeros_like(depths), depths).astype(np.uint64)
    lower_bounds = (1 << node_ids) >> 1
    seeds = mix(elements.repeat(depths) + node_ids * GOLDEN_RATIO_64)
    rates = np.maximum(lower_bounds, 1)
    covered_levels = weights.repeat(depths).astype(np.uint64) - lower_bounds

    min_times = np.full(len(multisets) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times, num_drawn = 0.0, 0
    while len(seeds):
        steps = math.ceil(_POINTS_PER_PASS / len(seeds))
        draws = mix(
            seeds
            + np.arange(num_drawn, num_drawn + steps, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        intervals = -np.log(((draws >> 11) + 1) * 2.0**-53) / rates
        intervals[0] += last_times
        times = intervals.cumsum(axis=0) if steps > 1 else intervals
        hashes = mix(draws)

        is_covered = (hashes & (rates - 1)) < covered_levels
        slots = set_ids * num_slots + ((hashes >> 32) * num_slots >> 32).view(np.int64)
        valid_times = times[is_covered]
        valid_hashes = hashes[is_covered]
        valid_slots = slots[is_covered]
        np.minimum.at(min_times, valid_slots, valid_times)
        min_indices = np.flatnonzero(valid_times == min_times[valid_slots])
        signatures[valid_slots[min_indices]] = valid_hashes[min_indices]

        stop_times = min_times.reshape(-1, num_slots).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[set_ids])
        seeds, rates, covered_levels, set_ids = (
            array[active] for array in (seeds, rates, covered_levels, set_ids)
        )
        last_times = times[-1, active]
        num_drawn = num_drawn + steps
    return signatures.reshape(-1, num_slots)
