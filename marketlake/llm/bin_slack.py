"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) on a length histogram.

Items of equal length are interchangeable, so planning needs only the count per length. Plan size
and running time therefore depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (item count per length) with the number of bins that use it.

    Each bin takes the longest remaining item and the combination of others that minimizes slack.
    A pattern stays optimal while enough of its items remain, so it is reused until they run out.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = _solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        yield pattern, n_bins
        for length, n in pattern.items():
            remaining[length] -= n * n_bins
            if not remaining[length]:
                del remaining[length]


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset, where bit s is set if the items so far can sum to s.

    Long items come first and the search stops at an exact fit, which saves short ones for later.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, steps = 1, []
    for length, n in _binary_split_counts(available, capacity):
        steps.append((length, n, reachable_sums))
        reachable_sums |= (reachable_sums << (length * n)) & capacity_mask
        if reachable_sums >> capacity:
            break

    selected = Counter()
    total = reachable_sums.bit_length() - 1
    for length, n, previous_sums in reversed(steps):
        if not (previous_sums >> total) & 1:
            selected[length] += n
            total -= length * n
    return selected


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into chunks of 1, 2, 4, ... that can form any count up to it."""
    for length, count in available.items():
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining > 0:
            yield length, min(chunk_size, remaining)
            remaining -= chunk_size
            chunk_size *= 2
