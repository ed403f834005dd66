"""Compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023) and their interval join.

In the Cartesian tree of a text's token hashes, every node is the minimum of its subtree. All
subsequences that lie within the subtree and contain the node therefore share its min-hash, and one
compact window represents them. Only about 2n / width of the n nodes have subtrees of at least
``width`` tokens. A window is stored as the range of start positions of subsequences of that width.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from yieldline.llm import arrays


class CompactWindows(NamedTuple):
    """Subsequences that start in ``[first, last]`` and share the min-hash ``key`` at ``pivot``."""

    text: np.ndarray
    key: np.ndarray
    pivot: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> CompactWindows:
    """Build each text's compact windows for one hash function. Their intervals do not overlap."""
    nodes = _find_wide_nodes(hashes, width)
    keys, text = hashes[nodes], np.searchsorted(bounds, nodes, "right") - 1
    left, right = _find_subtree_bounds(hashes, nodes, width)
    first = np.maximum(left, bounds[text])
    last = np.minimum(right, bounds[text + 1] - 1) - width + 1
    text, keys, nodes, first, last = (
        a[first <= last] for a in (text, keys, nodes, first, last)
    )

    # Collapse repeats of a token within its own subtree into one node.
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    offsets = bounds[text[is_start]]
    positions = (
        nodes[is_start] - offsets,
        first[is_start] - offsets,
        last[is_end] - offsets,
    )
    return CompactWindows(text[is_start], keys[is_start], *positions)


def _find_wide_nodes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Find nodes whose subtrees span at least ``width`` tokens, i.e. the sliding-window minima."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    minima = np.pad(sliding_reduce(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(sliding_reduce(np.maximum, minima, width) == hashes)


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values. ``ufunc`` must be idempotent."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_subtree_bounds(
    hashes: np.ndarray, nodes: np.ndarray, width: int
) -> list[np.ndarray]:
    """Find subtree bounds by scanning up to ``width`` tokens each way for a smaller hash."""
    padded = np.pad(hashes, (width, width + 1))
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * width + 1)
    is_smaller = windows[nodes] < hashes[nodes, None]
    is_smaller[:, [0, -1]] = True
    return [
        nodes - is_smaller[:, width - 1 :: -1].argmax(axis=1),
        nodes + is_smaller[:, width + 1 :].argmax(axis=1),
    ]


def find_overlaps(
    groups: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int, bridge: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges covered by at least ``depth`` of a group's closed intervals.

    Returns (group, first, last) arrays. Ranges separated by at most ``bridge`` positions are merged.
    """
    stride = int(last.max(initial=0)) + bridge + 2
    events = np.sort(
        np.append(2 * (groups * stride + first), 2 * (groups * stride + last) + 1)
    )
    run_starts, run_ends = arrays.find_true_runs(
        np.cumsum(1 - 2 * (events & 1)) >= depth
    )
    first = events[run_starts] >> 1
    last = events[run_ends] >> 1
    is_gap = np.ones(len(first) + 1, bool)
    is_gap[1:-1] = first[1:] - last[:-1] > bridge + 1
    return (
        first[is_gap[:-1]] // stride,
        first[is_gap[:-1]] % stride,
        last[is_gap[1:]] % stride,
    )
