"""Linear-time, non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier, "Linear-time suffix sorting: a new approach for suffix array
construction", 2016. A suffix's Lyndon prefix extends to the next smaller suffix. The first phase
sorts the suffixes into groups with equal Lyndon prefixes; the second sorts within each group.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

_DONE = -1


def build_suffix_array(symbols: np.ndarray) -> list[int]:
    """Return the start offsets of all suffixes, in lexicographic order."""
    return _induce_suffix_order(*_lyndon_groups(symbols)) if len(symbols) else []


def build_lcp_array(
    symbols: Sequence, suffix_array: Sequence[int], max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its `suffix_array` predecessor.

    Lengths are capped at `max_length`. Dropping a suffix's first symbol reduces its LCP by at most
    one (Kasai et al., 2001).
    """
    suffix_array = np.asarray(suffix_array, np.int64)
    predecessors = np.full(len(suffix_array), len(suffix_array))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded, lengths, length = [*symbols, None], [], 0
    for start, prev_start in enumerate(predecessors.tolist()):
        while (
            length < max_length
            and padded[start + length] == padded[prev_start + length]
        ):
            length += 1
        lengths.append(length)
        length -= length > 0
    return np.array(lengths, np.int64)[suffix_array]


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Return the groups in descending order and each suffix's previous suffix in a lower group.

    Suffixes are initially grouped by first symbol. Once a group is the highest remaining, its
    prefix is final and is appended to the prefixes of the suffixes its members point to. Those
    move to new groups directly above their old ones, with more extensions ranking higher.
    """
    _, initial_groups, counts = np.unique(
        symbols, return_inverse=True, return_counts=True
    )
    by_symbol = initial_groups.argsort(kind="stable").tolist()
    sizes = counts.tolist()
    members = [
        by_symbol[start:end] for start, end in pairwise(accumulate(sizes, initial=0))
    ]
    # The last entry is a sentinel for position -1, where every pointer chain ends.
    group_of = [*initial_groups.tolist(), None]
    prev_pointers = [-1] * len(symbols)
    subgroups: dict[int, list[int]] = {}
    stack = list(range(len(members)))
    final_groups = []
    while stack:
        if stack[-1] in subgroups:
            stack += reversed(subgroups.pop(stack[-1]))
            continue
        group = stack.pop()
        if not sizes[group]:
            continue
        suffixes = members[group]
        if sizes[group] < len(suffixes):
            suffixes = [suffix for suffix in suffixes if group_of[suffix] == group]
        final_groups.append(suffixes)

        extension_counts: dict[int, int] = {}
        for suffix in suffixes:
            prev = suffix - 1
            while group_of[prev] == _DONE:
                prev = prev_pointers[prev]
            prev_pointers[suffix], group_of[suffix] = prev, _DONE
            if prev >= 0 and sizes[group_of[prev]] > 1:
                extension_counts[prev] = extension_counts.get(prev, 0) + 1
        if not extension_counts:
            continue

        buckets: dict[tuple[int, int], list[int]] = {}
        for suffix, count in extension_counts.items():
            buckets.setdefault((-count, group_of[suffix]), []).append(suffix)
        for (_, old_group), bucket in sorted(buckets.items()):
            if len(bucket) < sizes[old_group]:
                sizes[old_group] -= len(bucket)
                subgroups.setdefault(old_group, []).append(len(members))
                for suffix in bucket:
                    group_of[suffix] = len(members)
                members.append(bucket)
                sizes.append(len(bucket))
    return final_groups, prev_pointers


def _induce_suffix_order(
    groups: list[list[int]], prev_pointers: list[int]
) -> list[int]:
    """Build the suffix array by induced sorting, filling each group's slots from the front.

    Suffixes with equal Lyndon prefixes are ordered by the text after that prefix. Starting from the
    empty suffix, each suffix follows one pointer chain to place those whose prefix ends before it.
    """
    size = len(prev_pointers)
    group_of = [_DONE] * (size + 1)
    next_slot = []
    slot = size + 1
    for group, suffixes in enumerate(groups):
        slot -= len(suffixes)
        next_slot.append(slot)
        for suffix in suffixes:
            group_of[suffix] = group
    suffix_array = [size] * (size + 1)
    for next_suffix in suffix_array:
        suffix = next_suffix - 1
        while (group := group_of[suffix]) != _DONE:
            suffix_array[next_slot[group]] = suffix
            next_slot[group] += 1
            group_of[suffix] = _DONE
            suffix = prev_pointers[suffix]
    return suffix_array[1:]
