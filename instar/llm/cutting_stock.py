"""Sequence packing as a cutting stock problem, solved with Gilmore-Gomory column generation.

The solver only needs a histogram of piece lengths, so its cost depends on sequence capacity rather than corpus size.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of rows in the linear program (LP). Beyond this, adjacent lengths are merged into one class.
MAX_CLASSES = 512
# Column generation stops at this proven optimality gap, or after the maximum number of pricing iterations.
RELATIVE_GAP = 1e-5
MAX_PRICINGS = 400
_PRICINGS_PER_INVERSION = 20
_DUAL_SMOOTHING = 0.99
_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A packing pattern used `sequences` times. `pieces` maps each length to its count per sequence."""

    sequences: int
    pieces: Counter[int]


def cutting_plan(
    histogram: dict[int, int], capacity: int, max_classes: int = MAX_CLASSES
) -> list[Pattern]:
    """Return patterns that fit within `capacity` and together use every piece in the histogram exactly once.

    The LP solution is rounded down, and patterns with unused capacity are reduced by one more sequence. This leaves a
    residual of fewer than two sequences per length class, which are packed greedily using exact subset sum. Long pieces
    go first because they are the hardest to place.
    """
    if not histogram:
        return []
    remaining = Counter(histogram)
    classes = _build_length_classes(histogram, max_classes)
    widths = np.array([lengths[0] for lengths in classes])
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in classes], float
    )
    patterns, amounts = solve_relaxation(widths, demand, capacity)
    plan = []
    for slots, amount in zip(patterns, amounts, strict=True):
        class_slots = [(classes[i], int(slots[i])) for i in np.flatnonzero(slots)]
        has_slack = slots @ widths < capacity
        plan += _expand_class_pattern(
            class_slots, max(int(amount + 1e-6 - has_slack), 0), remaining
        )
    while remaining:
        plan.append(
            _consume_pieces(
                _find_fullest_pattern(
                    remaining, capacity, preference=lambda length: length
                ),
                remaining,
            )
        )
    return plan


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional amounts that meet demand with the fewest sequences.

    Solves the LP relaxation with the revised simplex method, keeping one basic pattern per width. A knapsack pricing
    subproblem uses the dual prices to find patterns with negative reduced cost, which enter the basis. Every
    intermediate basis is feasible. The duals oscillate between iterations, so they are smoothed toward those that gave
    the best lower bound (Wentges smoothing).
    """
    basis = _build_greedy_basis(widths, demand, capacity)
    best_duals = widths / capacity
    smoothing = _DUAL_SMOOTHING
    for iteration in range(MAX_PRICINGS):
        if iteration % _PRICINGS_PER_INVERSION == 0:
            inverse = _invert_basis(basis)
        amounts = np.maximum(inverse @ demand, 0)
        duals = smoothing * best_duals + (1 - smoothing) * inverse.sum(axis=0)
        candidates = find_best_patterns(widths, duals, capacity)
        best_duals = max(best_duals, duals / (candidates @ duals).max(), key=demand.dot)
        if amounts.sum() <= best_duals @ demand * (1 + RELATIVE_GAP):
            break
        smoothing = (
            _DUAL_SMOOTHING
            if (candidates @ inverse.sum(axis=0)).max() > 1 + _TOLERANCE
            else 0
        )
        _pivot_in(candidates, basis, inverse, amounts)
    return basis.astype(np.int64), np.maximum(_invert_basis(basis) @ demand, 0)


def _build_greedy_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible triangular basis by using each fullest pattern until one of its widths is exhausted."""
    basis = np.zeros((len(widths),) * 2)
    unmet = demand.astype(float)
    available = Counter(dict.fromkeys(widths.tolist(), capacity))
    for pattern in basis:
        pieces = _find_fullest_pattern(
            available,
            capacity,
            dict(zip(widths.tolist(), unmet * widths, strict=True)).get,
        )
        pattern[:] = [pieces[width] for width in widths.tolist()]
        used = np.flatnonzero(pattern)
        exhausted = used[np.argmin(unmet[used] / pattern[used])]
        unmet -= pattern * unmet[exhausted] / pattern[exhausted]
        del available[widths[exhausted]]
    return basis


def _pivot_in(
    candidates: np.ndarray, basis: np.ndarray, inverse: np.ndarray, amounts: np.ndarray
) -> None:
    """Pivot candidate patterns into the basis, in place, while any of them reduces the sequence count."""
    for _ in candidates:
        gains = candidates @ inverse.sum(axis=0) - 1
        if gains.max() <= _TOLERANCE:
            return
        entering = candidates[gains.argmax()]
        direction = inverse[:, entering > 0] @ entering[entering > 0]
        eligible = np.flatnonzero(direction > 1e-7)
        leaving = eligible[
            np.argmin((amounts[eligible] + _TOLERANCE) / direction[eligible])
        ]
        step = amounts[leaving] / direction[leaving]
        np.maximum(amounts - step * direction, 0, out=amounts)
        _update_inverse(inverse, direction, leaving)
        basis[leaving], amounts[leaving] = entering, step


def _invert_basis(basis: np.ndarray) -> np.ndarray:
    """Invert the matrix whose columns are the basis patterns by pivoting them into the identity one at a time.

    Avoids `np.linalg.inv`, which can hang with multithreaded BLAS after a fork. Starting Spark requires a fork.
    """
    inverse = np.eye(len(basis))
    pivot_rows = []
    unused = np.ones(len(basis), bool)
    for pattern in basis:
        direction = inverse[:, pattern > 0] @ pattern[pattern > 0]
        pivot_rows.append(np.argmax(np.abs(direction) * unused))
        unused[pivot_rows[-1]] = False
        _update_inverse(inverse, direction, pivot_rows[-1])
    return inverse[pivot_rows]


def _update_inverse(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place for a pivot on row `leaving`, where `direction` is `inverse @ entering`."""
    pivot_row = inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(direction)
    inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    inverse[leaving] = pivot_row


def find_best_patterns(
    widths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each width, backtracking through one unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for i in np.argsort(widths):
        size, value = widths[i], duals[i]
        while size <= capacity and value > best_value[size] + _TOLERANCE:
            candidate_value = best_value[:-size] + value
            improved = candidate_value > best_value[size:]
            np.copyto(best_value[size:], candidate_value, where=improved)
            np.copyto(last_added[size:], i, where=improved)
            size, value = 2 * size, 2 * value
    patterns = np.eye(len(widths))
    slack = capacity - widths
    while len(rows := np.flatnonzero(last_added[slack] >= 0)):
        added = last_added[slack[rows]]
        patterns[rows, added] += 1
        slack[rows] -= widths[added]
    return patterns


def _build_length_classes(
    histogram: dict[int, int], max_classes: int
) -> list[list[int]]:
    """Group lengths into classes, each sorted longest first, merging where rounding up adds the least padding."""
    lengths = np.array(sorted(histogram))
    widths, counts = lengths, np.array([histogram[length] for length in lengths], float)
    while len(widths) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(widths))
        counts[merge_index + 1] += counts[merge_index]
        widths, counts = np.delete(widths, merge_index), np.delete(counts, merge_index)
    return [
        members[::-1].tolist()
        for members in np.split(lengths, np.searchsorted(lengths, widths[:-1], "right"))
    ]


def _expand_class_pattern(
    class_slots: list[tuple[list[int], int]],
    num_sequences: int,
    remaining: Counter[int],
) -> Iterator[Pattern]:
    """Fill a class-level pattern from `remaining`, starting a new concrete pattern whenever a length is exhausted."""
    while num_sequences:
        pieces = Counter()
        for lengths, slots in class_slots:
            for length in lengths:
                if count := min(slots, remaining[length]):
                    pieces[length] = count
                    slots -= count
        if not pieces:
            return
        yield (pattern := _consume_pieces(pieces, remaining, num_sequences))
        num_sequences -= pattern.sequences


def _consume_pieces(
    pieces: Counter[int], remaining: Counter[int], max_sequences: float = np.inf
) -> Pattern:
    """Subtract `pieces` from `remaining` in place as many times as possible, up to `max_sequences`."""
    num_sequences = min(
        max_sequences, *(remaining[length] // count for length, count in pieces.items())
    )
    for length, count in pieces.items():
        remaining[length] -= num_sequences * count
        if not remaining[length]:
            del remaining[length]
    return Pattern(num_sequences, pieces)


def _find_fullest_pattern(
    remaining: Counter[int], capacity: int, preference: Callable[[int], float]
) -> Counter[int]:
    """Return the fullest pattern containing the longest remaining piece, breaking ties by highest `preference`.

    Solves subset sum with a bitset: bit n is set if the pieces processed so far can sum to n. Lengths are processed in
    ascending order of preference.
    """
    longest = max(remaining)
    pieces = Counter([longest])
    slack = capacity - longest
    sums = 1
    slack_mask = (2 << slack) - 1
    history = []
    for length in sorted(
        (length for length in remaining if length <= slack), key=preference
    ):
        available = min(remaining[length] - pieces[length], slack // length)
        history.append((length, available, sums))
        for exponent in range(available.bit_length()):
            sums |= (
                sums << length * min(2**exponent, available + 1 - 2**exponent)
                & slack_mask
            )
    target = sums.bit_length() - 1
    for length, available, prev_sums in reversed(history):
        count = min(available, target // length)
        while count and not prev_sums >> target - count * length & 1:
            count -= 1
        if count:
            pieces[length] += count
            target -= count * length
    return pieces
