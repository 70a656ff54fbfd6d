"""Plan how to pack pieces into context windows from a histogram of their lengths.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Runtime and plan size depend only on the window size, not on
the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingLayout(NamedTuple):
    """A layout shared by `repeats` windows, with `runs` of (piece length, piece count)."""

    free: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_windows(
    histogram: Mapping[int, int], window_size: int, max_depth: int, n_bins: int
) -> list[PackingLayout]:
    """Return packing layouts with exactly one slot for every piece in `histogram`.

    Lengths are rounded up to one of `n_bins` sizes. All combinations of at most `max_depth` sizes
    that fill a window are enumerated, and their repeat counts are fitted to the histogram and
    rounded. The remaining pieces are packed using best-fit decreasing.
    """
    remaining = Counter(histogram)
    bin_width = -(-window_size // n_bins)
    layouts = []
    for sizes, repeats in _fit_combinations(
        remaining, bin_width, window_size // bin_width, max_depth
    ):
        while repeats and (
            lengths := _find_available_lengths(remaining, sizes, bin_width)
        ):
            n_windows = min(
                repeats, *(remaining[length] // n for length, n in lengths.items())
            )
            remaining.subtract({length: n * n_windows for length, n in lengths.items()})
            layouts.append(
                PackingLayout(
                    window_size - sum(lengths.elements()),
                    n_windows,
                    tuple(lengths.items()),
                )
            )
            repeats -= n_windows
    return _pack_best_fit(layouts, remaining, window_size)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find x >= 0 that minimizes |matrix @ x - target| with the Lawson-Hanson active set method."""
    support, coeffs = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-7 * max(1.0, np.abs(target).max())
    prev_loss = np.inf
    while True:
        residual = target - matrix[:, support] @ coeffs
        neg_gradient = residual @ matrix
        neg_gradient[support] = 0
        if neg_gradient.max() <= tolerance or residual @ residual >= prev_loss:
            return np.bincount(support, coeffs, matrix.shape[1])
        prev_loss = residual @ residual
        support = np.append(support, neg_gradient.argmax())
        coeffs = np.append(coeffs, 0)
        while True:
            columns = matrix[:, support]
            candidate = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(candidate < 0)
            if not len(negative):
                break
            # Step towards the unconstrained optimum until the first coefficient reaches zero.
            step_sizes = coeffs[negative] / (coeffs[negative] - candidate[negative])
            coeffs = coeffs + step_sizes.min() * (candidate - coeffs)
            drop_idx = negative[step_sizes.argmin()]
            support = np.delete(support, drop_idx)
            coeffs = np.delete(coeffs, drop_idx)
        coeffs = candidate


def _fit_combinations(
    histogram: Counter, bin_width: int, capacity: int, max_depth: int
) -> list[tuple[tuple[int, ...], int]]:
    bin_counts = np.zeros(capacity + 2)
    for length, count in histogram.items():
        bin_counts[-(-length // bin_width)] += count

    def iter_combinations(
        free: int, max_size: int, slots: int
    ) -> Iterator[tuple[int, ...]]:
        if free == 0:
            yield ()
            return
        for size in range(min(free, max_size), (free - 1) // slots, -1):
            if bin_counts[size]:
                yield from (
                    (size, *rest)
                    for rest in iter_combinations(free - size, size, slots - 1)
                )

    combinations = list(iter_combinations(capacity, capacity, max_depth))
    if not combinations:
        return []
    matrix = np.array(
        [np.bincount(sizes, minlength=len(bin_counts)) for sizes in combinations], float
    )
    repeats = np.rint(non_negative_least_squares(matrix.T, bin_counts))
    return [(sizes, int(n)) for sizes, n in zip(combinations, repeats) if n]


def _find_available_lengths(
    remaining: Counter, sizes: tuple[int, ...], bin_width: int
) -> Counter | None:
    """Select the longest remaining piece for each size, or return None if a bin is exhausted."""
    selected: Counter = Counter()
    for size in sizes:
        lengths = range(size * bin_width, (size - 1) * bin_width, -1)
        length = next(
            (length for length in lengths if remaining[length] > selected[length]), None
        )
        if length is None:
            return None
        selected[length] += 1
    return selected


def _pack_best_fit(
    layouts: list[PackingLayout], remaining: Counter, window_size: int
) -> list[PackingLayout]:
    layouts = sorted([*layouts, PackingLayout(window_size, remaining.total(), ())])
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            free, repeats, runs = layouts.pop(bisect_left(layouts, (length,)))
            per_window = min(free // length, n_remaining)
            n_windows = min(repeats, n_remaining // per_window)
            insort(
                layouts,
                PackingLayout(
                    free - per_window * length, n_windows, (*runs, (length, per_window))
                ),
            )
            if n_windows < repeats:
                insort(layouts, PackingLayout(free, repeats - n_windows, runs))
            n_remaining -= n_windows * per_window
    return [layout for layout in layouts if layout.runs]
