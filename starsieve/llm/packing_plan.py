"""Plan packed sequence layouts from a length histogram (based on Krell et al., 2021).

The planner enumerates all combinations of up to three lengths that fill the window, then uses
non-negative least squares to find repeat counts that reproduce the histogram. The counts are rounded
and the remaining pieces are packed with best-fit decreasing. The cost depends only on the window size.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass

import numpy as np

# Lengths are rounded up into this many classes for the solver; the layouts use exact lengths.
LENGTH_CLASSES = 512


@dataclass(frozen=True)
class Layout:
    """A packing pattern of piece `lengths`, used for `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def exact_fit_combinations(capacity: int) -> np.ndarray:
    """Return all triples a <= b <= c that sum to `capacity`, where 0 marks an empty slot."""
    low, middle = np.triu_indices(capacity // 2 + 1)
    combinations = np.column_stack([low, middle, capacity - low - middle])
    return combinations[combinations[:, 2] >= middle]


def solve_repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each combination with the Lawson-Hanson active-set method.

    The inverse Gram matrix is updated incrementally as columns enter and leave the active set.
    At most one combination per class gets a positive count, so the rounding error is small.
    """

    def count_pieces(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        piece_counts = np.bincount(
            combinations[indices].ravel(), weights.repeat(3), len(counts)
        )
        return np.append(0.0, piece_counts[1:])

    def dot_columns(indices: np.ndarray | slice, histogram: np.ndarray) -> np.ndarray:
        return sum(histogram[class_ids] for class_ids in combinations[indices].T)

    active = np.zeros(0, int)
    repeats = np.zeros(0)
    gram_inv = np.zeros((0, 0))
    error = math.inf
    while True:
        residual = counts - count_pieces(active, repeats)
        gains = dot_columns(slice(None), residual)
        entering = np.array([gains.argmax()])
        column = count_pieces(entering, np.ones(1))
        gram_column = dot_columns(active, column)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if (
            gains.max() <= 1e-7 * counts.max()
            or schur_complement < 1e-9
            or residual @ residual >= error
        ):
            break
        error = residual @ residual
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)

        while (
            solution := repeats
            + gram_inv @ dot_columns(active, counts - count_pieces(active, repeats))
        ).min() < 0:
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            leaving = step_sizes.argmin()
            keep_mask = np.arange(len(active)) != leaving
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            repeats = np.maximum(
                repeats + step_sizes[leaving] * (solution - repeats), 0
            )[keep_mask]
            active = active[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        repeats = solution
    return np.bincount(active, repeats, len(combinations))


def _draw(classes: list[range], repeats: int, remaining: list[int]) -> list[Layout]:
    """Allocate up to `repeats` sequences with one piece per class, decrementing `remaining` in place."""
    layouts = []
    while repeats:
        lengths = []
        for options in classes:
            length = next(
                (
                    option
                    for option in options
                    if remaining[option] > lengths.count(option)
                ),
                None,
            )
            if length is None:
                return layouts
            lengths.append(length)
        n_sequences = min(
            repeats, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            remaining[length] -= n_sequences
        layouts.append(Layout(tuple(lengths), n_sequences))
        repeats -= n_sequences
    return layouts


def _best_fit(layouts: list[Layout], remaining: list[int], window: int) -> list[Layout]:
    """Pack the `remaining` pieces, longest first, into the fullest sequences that fit them (best-fit decreasing)."""

    def free_space(layout: Layout) -> int:
        return window - sum(layout.lengths)

    bins = sorted([*layouts, Layout((), sum(remaining) + 1)], key=free_space)
    for length in range(window, 0, -1):
        while remaining[length]:
            target = bins.pop(bisect.bisect_left(bins, length, key=free_space))
            per_sequence = min(free_space(target) // length, remaining[length])
            n_sequences = min(target.repeats, remaining[length] // per_sequence)
            remaining[length] -= n_sequences * per_sequence
            bisect.insort(
                bins,
                Layout(target.lengths + (length,) * per_sequence, n_sequences),
                key=free_space,
            )
            if n_sequences < target.repeats:
                bisect.insort(
                    bins,
                    Layout(target.lengths, target.repeats - n_sequences),
                    key=free_space,
                )
    return [layout for layout in bins if layout.lengths]


def plan_layouts(histogram: dict[int, int], window: int) -> list[Layout]:
    """Return layouts that hold exactly the pieces in `histogram`. Lengths must be between 1 and `window`.

    Each step exhausts a combination or a length, or halves its remaining count, so there are only a few
    layouts per length regardless of the number of pieces.
    """
    remaining = [histogram.get(length, 0) for length in range(window + 1)]
    class_width = math.ceil(window / LENGTH_CLASSES)
    class_lengths = [
        range(i * class_width, max(0, (i - 1) * class_width), -1)
        for i in range(window // class_width + 1)
    ]
    counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in class_lengths],
        np.float64,
    )

    combinations = exact_fit_combinations(len(class_lengths) - 1)
    repeats = solve_repeats(combinations, counts)
    layouts = []
    for combination_id in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats)
    ]:
        classes = [class_lengths[i] for i in combinations[combination_id, ::-1] if i]
        layouts += _draw(classes, round(repeats[combination_id]), remaining)
    return _best_fit(layouts, remaining, window)
