"""Proportional budget allocation across a bounded number of groups, using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap to the other groups."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_idx = (i for i, weight in enumerate(weights) if weight > 0)
    for i in sorted(eligible_idx, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), budget * weights[i] / remaining_weight)
        budget -= shares[i]
        remaining_weight -= weights[i]
    return shares


def sainte_lague(
    weights: Sequence[Fraction], budget: int, caps: Sequence[int]
) -> list[int]:
    """Allocate an integer ``budget`` using the Sainte-Laguë method, subject to ``caps``.

    Each unit goes to the group with the highest quotient ``weight / (2 * count + 1)`` among those
    below their cap. Ties go to the lowest index, and units that no group can accept remain
    unallocated. Increasing the budget never reduces a group's allocation.
    """
    if not any(weights):
        return [0] * len(weights)
    # Rounding the shares of a slightly smaller budget selects exactly the quotients above some
    # threshold and never over-allocates. That leaves about one unit per group for the heap loop.
    scale = Fraction(max(0, 2 * budget - len(weights)), 2) / sum(weights)
    counts = [
        min(c, int(w * scale + Fraction(1, 2)))
        for w, c in zip(weights, caps, strict=True)
    ]

    def make_entry(i: int) -> tuple[Fraction, int]:
        return -Fraction(weights[i]) / (2 * counts[i] + 1), i

    heap = [make_entry(i) for i, w in enumerate(weights) if w and counts[i] < caps[i]]
    heapq.heapify(heap)
    remaining = budget - sum(counts)
    while remaining and heap:
        _, i = heapq.heappop(heap)
        counts[i] += 1
        remaining -= 1
        if counts[i] < caps[i]:
            heapq.heappush(heap, make_entry(i))
    return counts
