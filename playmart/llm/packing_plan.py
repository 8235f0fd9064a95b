"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

The configuration linear program (LP; Gilmore and Gomory, 1961) determines how often to use each
combination of lengths. It is solved on a grid of length classes by multiplicative weights (Garg and
Könemann, 1998), then rounded to whole sequences of actual lengths. Time and memory depend on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np

Configuration = tuple[int, ...]
# Maps a sequence's free space to the length of its next piece, or 0 if there is none.
Pick = Callable[[int], int]

GRID_CLASSES = 256
MAX_PASSES = 16
# The cost of a pass is proportional to the number of non-empty classes, so cap classes * passes.
CLASS_PASS_BUDGET = 1024
# Stop searching once the solution is within this relative gap of a lower bound.
TOLERANCE = 0.001

# A round covers at most this fraction of a class's demand and scales its weight by e^-_DECAY.
_STEP_SIZE = 1 / 16
_DECAY = 0.01
_WARMUP_ROUNDS_PER_CLASS = 8


@dataclass(frozen=True)
class Layout:
    """A group of ``count`` sequences that each hold ``copies[length]`` pieces of each length."""

    count: int
    copies: dict[int, int]


def best_configuration(weights: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack of capacity ``len(weights) - 1`` and return the chosen sizes."""
    best_weight = np.zeros(len(weights))
    last_size = np.zeros(len(weights), dtype=np.int64)
    for capacity in range(1, len(weights)):
        candidates = best_weight[:capacity] + weights[capacity:0:-1]
        remainder = candidates.argmax()
        best_weight[capacity], last_size[capacity] = (
            candidates[remainder],
            capacity - remainder,
        )
    sizes, capacity = [], len(weights) - 1
    while capacity:
        sizes.append(int(last_size[capacity]))
        capacity -= sizes[-1]
    return tuple(sorted((size for size in sizes if weights[size] > 0), reverse=True))


def _cover_demand(demand: np.ndarray, weights: np.ndarray) -> Counter[Configuration]:
    """Cover the demand once, adding a small amount of the maximum-weight configuration per round.

    The weights of covered sizes decay, which prioritises sizes that are hard to pack.
    """
    uncovered = np.where(demand > 0, 1.0, 0.0)
    usage: Counter[Configuration] = Counter()
    while (is_active := uncovered > 1e-9).any():
        configuration = best_configuration(
            is_active * weights * np.exp(_DECAY / _STEP_SIZE * uncovered)
        )
        sizes, copies = np.unique(configuration, return_counts=True)
        amount = (
            np.minimum(uncovered[sizes], _STEP_SIZE) * demand[sizes] / copies
        ).min()
        uncovered[sizes] -= amount * copies / demand[sizes]
        usage[configuration] += amount
    return usage


def _warm_up_weights(demand: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Move the weights toward the dual prices, using rounds that do not consume demand.

    The round count is fixed because a rare size that fills a common size's gaps makes steps tiny.
    """
    weights = weights * (demand > 0)
    for _ in range(_WARMUP_ROUNDS_PER_CLASS * np.count_nonzero(demand)):
        sizes, copies = np.unique(best_configuration(weights), return_counts=True)
        amount = (_STEP_SIZE * demand[sizes] / copies).min()
        weights[sizes] *= np.exp(-_DECAY / _STEP_SIZE * amount * copies / demand[sizes])
    return weights


def _lower_bound(demand: np.ndarray, weights: np.ndarray) -> float:
    """Return the dual bound, valid for any weights: total weight / maximum weight per sequence."""
    configuration = best_configuration(weights * (demand > 0))
    return (
        weights @ demand / weights[list(configuration)].sum() if configuration else 0.0
    )


def solve_configurations(
    demand: np.ndarray, max_passes: int = 1
) -> Counter[Configuration]:
    """Return fractional configuration counts that cover ``demand[size]`` pieces of each size.

    Weights are initialised to the sizes, which are the dual prices for a zero-waste packing. Each
    further pass refines them and solves again, until the best solution is within ``TOLERANCE`` of
    the dual bound.
    """
    demand, weights = demand.astype(np.float64), np.arange(
        len(demand), dtype=np.float64
    )
    best, bound = _cover_demand(demand, weights), 0.0
    for _ in range(max_passes - 1):
        bound = max(bound, _lower_bound(demand, weights))
        if best.total() <= (1 + TOLERANCE) * bound:
            break
        weights = _warm_up_weights(demand, weights)
        best = min(best, _cover_demand(demand, weights), key=Counter.total)
    return best


class _PackingState:
    """Tracks the unassigned pieces and the layouts built so far."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.left = histogram.astype(np.int64)
        self.capacity = len(histogram) - 1
        self.layouts: list[Layout] = []

    def longest(self, free_space: int, reserved: int = 0) -> int:
        """Return the longest available length that fits in ``free_space - reserved``, or 0."""
        return int(
            np.flatnonzero(self.left[: free_space - reserved + 1]).max(initial=0)
        )

    def nearest(self, free_space: int, wanted: float) -> int:
        """Return the available length closest to ``wanted`` that fits, or 0.

        Prefers lengths that leave no gap, or a gap that one more piece can fill exactly.
        """
        feasible = np.flatnonzero(self.left[: free_space + 1])
        if not len(feasible):
            return 0
        gaps = free_space - feasible
        exact_fits = feasible[(gaps == 0) | (self.left[gaps] > (gaps == feasible))]
        candidates = exact_fits if len(exact_fits) else feasible
        return int(candidates[np.abs(candidates - wanted).argmin()])

    def fill(self, pickers: Iterable[Pick], max_sequences: int) -> int:
        """Add a layout of up to ``max_sequences`` identical sequences and return their count.

        Each picker selects at most one piece. The remaining space is filled by best fit.
        """
        copies: Counter[int] = Counter()
        free_space = self.capacity

        def allocate_piece(length: int) -> int:
            if length:
                copies[length] += 1
                self.left[length] -= 1
            return length

        for picker in pickers:
            free_space -= allocate_piece(picker(free_space))
        if not copies:
            return 0
        while length := allocate_piece(self.nearest(free_space, free_space)):
            free_space -= length
        n_repeats = min(
            max_sequences - 1,
            *(self.left[length] // count for length, count in copies.items()),
        )
        for length, count in copies.items():
            self.left[length] -= n_repeats * count
        self.layouts.append(Layout(int(n_repeats) + 1, dict(copies)))
        return int(n_repeats) + 1

    def place_all(
        self,
        usage: Counter[Configuration],
        build_pickers: Callable[[Configuration], list[Pick]],
    ) -> list[Layout]:
        """Round ``usage`` to whole sequences, longest pieces first, carrying fractions forward.

        The few pieces left over after rounding are packed by best fit.
        """
        carry = 0.0
        for configuration in sorted(usage, reverse=True):
            carry += usage[configuration]
            while carry >= 0.5 and (
                n_filled := self.fill(build_pickers(configuration), int(carry + 0.5))
            ):
                carry -= n_filled
            carry = min(carry, 0.5)
        while self.left.any():
            self.fill([self.longest], int(self.left.max()))
        return self.layouts


def _plan_rounding_nearest(histogram: np.ndarray, n_classes: int) -> list[Layout]:
    """Plan with lengths rounded to the nearest class. No space is wasted if the errors cancel."""
    state = _PackingState(histogram)
    class_width = state.capacity / n_classes
    classes = np.maximum(np.rint(np.arange(len(histogram)) / class_width), 1).astype(
        np.int64
    )

    def build_pickers(configuration: Configuration) -> list[Pick]:
        first_lengths = np.flatnonzero((classes == configuration[0]) & (state.left > 0))
        middle_pickers = (
            partial(state.nearest, wanted=size * class_width)
            for size in configuration[1:-1]
        )
        return (
            [lambda free_space: int(first_lengths[-1]), *middle_pickers]
            if len(first_lengths)
            else []
        )

    return state.place_all(
        solve_configurations(np.bincount(classes, histogram)), build_pickers
    )


def _plan_rounding_up(histogram: np.ndarray, n_classes: int) -> list[Layout]:
    """Plan with lengths rounded up. All configurations fit, so the plan is as good as the LP's."""
    state = _PackingState(histogram)
    classes = -(-np.arange(len(histogram)) * n_classes // state.capacity)

    def build_pickers(configuration: Configuration) -> list[Pick]:
        slot_sizes = np.array(configuration) * state.capacity // n_classes
        return [
            partial(state.longest, reserved=reserved)
            for reserved in slot_sizes.sum() - slot_sizes.cumsum()
        ]

    demand = np.bincount(classes, histogram)
    max_passes = min(MAX_PASSES, CLASS_PASS_BUDGET // np.count_nonzero(demand))
    return state.place_all(solve_configurations(demand, max_passes), build_pickers)


def _count_sequences(layouts: list[Layout]) -> int:
    return sum(layout.count for layout in layouts)


def sequence_count_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of sequences needed.

    Uses the total token count, and the fact that a sequence holds at most k pieces longer than
    1/(k+1) of its capacity.
    """
    lengths = np.arange(len(histogram))
    bounds = (
        -(-(histogram @ (lengths * (k + 1) // len(histogram))) // k)
        for k in (*range(1, 9), len(histogram) - 1)
    )
    return int(max(bounds))


def plan_layouts(histogram: np.ndarray, n_classes: int = GRID_CLASSES) -> list[Layout]:
    """Pack ``histogram[length]`` pieces of each length into sequences of ``len(histogram) - 1``.

    A fast heuristic suffices when short pieces are plentiful. If it leaves too much space, as when
    all pieces are long or slightly too long to fit together, the LP is solved in full and the
    better plan is returned.
    """
    n_classes = min(n_classes, len(histogram) - 1)
    heuristic_plan = _plan_rounding_nearest(histogram, n_classes)
    if _count_sequences(heuristic_plan) <= (1 + TOLERANCE) * sequence_count_lower_bound(
        histogram
    ):
        return heuristic_plan
    return min(
        heuristic_plan, _plan_rounding_up(histogram, n_classes), key=_count_sequences
    )
