"""Bin packing with linear grouping (Fernandez de la Vega and Lueker, 1981) over a histogram of chunk lengths.

Sequences with the same layout are processed as one batch, so time and memory scale with the sequence capacity
rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once it can reduce the sequence count by at most this fraction.
_TOLERANCE = 1e-4
_PRICING_PASSES = 40


class SequenceBatch(NamedTuple):
    """`count` sequences, each with remaining capacity `room` and the same `runs` of (length, chunk count)."""

    room: int
    count: int
    runs: tuple[tuple[int, int], ...]


def plan_batches(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_ratio: float
) -> list[SequenceBatch]:
    """Build a packing plan from a histogram that maps chunk length to chunk count.

    Large chunks, those longer than `small_ratio` of the capacity, are rounded up to `num_groups` sizes, and a
    linear program selects configurations for those sizes. The slots are then filled with the actual lengths.
    Small chunks, and any large ones left after rounding down to whole sequences, are packed by best fit.
    """
    large_histogram = {
        length: n
        for length, n in histogram.items()
        if small_ratio * capacity < length < capacity
    }
    pending = group_lengths_linearly(large_histogram, num_groups)
    demands = {
        size: sum(count for _, count in queue) for size, queue in pending.items()
    }
    batches = [
        batch
        for slots, count in optimise_configurations(demands, capacity)
        for batch in _fill_configuration(slots, count, pending, capacity)
    ]
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_histogram}
    )
    for length, count in (entry for queue in pending.values() for entry in queue):
        remaining[length] += count
    return pack_best_fit(batches, remaining, capacity)


def group_lengths_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split chunks into equal-count groups by descending length, rounding each up to its group's maximum.

    Returns a queue of (length, chunk count) pairs for each rounded size.
    """
    chunks_per_group = -(-sum(histogram.values()) // num_groups)
    groups = defaultdict(deque)
    free_slots = 0
    size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, chunks_per_group
            assigned = min(count, free_slots)
            groups[size].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


def optimise_configurations(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the slot sizes and sequence count of each selected configuration, with counts rounded down.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961). Every basis is
    feasible, so the packing is valid even if the search stops early.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    required = np.array(list(demands.values()))
    # Perturb the demands, since equal ones would tie the ratio test at almost every pivot.
    perturbed = required + np.random.default_rng(0).uniform(0, 0.01, len(sizes))
    basis, inverse = _build_greedy_basis(sizes, perturbed, capacity)
    amounts = inverse @ perturbed
    lower_bound = sizes @ perturbed / capacity
    for _ in range(_PRICING_PASSES):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        values = np.append(dual_prices, 0)[candidates].sum(axis=1)
        if values.max() < 1 + _TOLERANCE or amounts.sum() < lower_bound * (
            1 + _TOLERANCE
        ):
            break
        for _ in range(len(sizes)):
            entering = candidates[values.argmax()]
            entering = entering[entering >= 0]
            direction = inverse[:, entering].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > 1e-7)
            row = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = amounts[row] / direction[row]
            pivot_row = inverse[row] / direction[row]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            amounts -= step * direction
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            amounts[row], inverse[row], basis[row] = (
                step,
                pivot_row,
                np.bincount(entering, minlength=len(sizes)),
            )
            dual_prices -= (values.max() - 1) * pivot_row
            values = np.append(dual_prices, 0)[candidates].sum(axis=1)
            if values.max() < 1 + _TOLERANCE:
                break

    selected = []
    for configuration, amount in zip(basis, amounts):
        is_used = configuration > 0
        count = int(min(amount, (required[is_used] // configuration[is_used]).min()))
        if count > 0:
            required = required - count * configuration
            selected.append((np.repeat(sizes, configuration).tolist(), count))
    return selected


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis by repeatedly packing the largest remaining sizes until one is exhausted.

    Returns the configurations and the basis inverse, which maps demands to configuration amounts. An exhausted
    size never appears in a later configuration, so the inverse is computed by substitution. Do not use
    `np.linalg.inv`: with OpenBLAS 0.3.30 it deadlocks once the process has forked, as it does to start Spark.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining = demands.copy()
    inverse = np.zeros(basis.shape)
    for row, configuration in enumerate(basis):
        free_capacity = capacity
        while (
            feasible_sizes := np.where(
                (remaining > 0) & (sizes <= free_capacity), sizes, 0
            )
        ).any():
            configuration[feasible_sizes.argmax()] += 1
            free_capacity -= feasible_sizes.max()
        used = np.flatnonzero(configuration)
        bottleneck = used[(remaining[used] / configuration[used]).argmin()]
        remaining -= remaining[bottleneck] / configuration[bottleneck] * configuration
        remaining[bottleneck] = 0
        prev_rows = np.flatnonzero(basis[:row, bottleneck])
        inverse[row, bottleneck] = 1
        inverse[row] = (
            inverse[row] - basis[prev_rows, bottleneck] @ inverse[prev_rows]
        ) / configuration[bottleneck]
    return basis, inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, as size indices padded with -1."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent, so compute them together.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + dual_prices, 0)
        best_value[capacities] = values.max(axis=1).clip(min=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    slots = [np.arange(len(sizes))]
    capacities = capacity - sizes
    while (last_item[capacities] >= 0).any():
        slots.append(last_item[capacities])
        capacities = capacities - np.append(sizes, 0)[last_item[capacities]]
    return np.stack(slots, axis=1)


def _fill_configuration(
    slots: list[int],
    count: int,
    pending: Mapping[int, deque[tuple[int, int]]],
    capacity: int,
) -> list[SequenceBatch]:
    """Assign pending chunks to `count` sequences of one configuration, reclaiming capacity lost to rounding."""

    def fill_slot(
        batch: SequenceBatch, queue: deque[tuple[int, int]]
    ) -> Iterator[SequenceBatch]:
        unfilled = batch.count
        while unfilled:
            length, available = queue.popleft()
            assigned = min(available, unfilled)
            if available > assigned:
                queue.appendleft((length, available - assigned))
            unfilled -= assigned
            yield _extend_batch(batch, assigned, length, 1)

    batches = [SequenceBatch(capacity, count, ())]
    for size in slots:
        batches = [
            sub_batch
            for batch in batches
            for sub_batch in fill_slot(batch, pending[size])
        ]
    return batches


def pack_best_fit(
    batches: list[SequenceBatch], histogram: Mapping[int, int], capacity: int
) -> list[SequenceBatch]:
    """Pack by best-fit decreasing: add each chunk to the fullest sequence it fits in, or start a new one."""
    batches = sorted(batches)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(batches, (length,))
            batch = (
                batches.pop(best_index)
                if best_index < len(batches)
                else SequenceBatch(capacity, count, ())
            )
            # The selected sequence remains the best fit until no more chunks of this length fit in it.
            chunks_per_sequence = min(batch.room // length, count)
            num_sequences = min(batch.count, count // chunks_per_sequence)
            insort(
                batches,
                _extend_batch(batch, num_sequences, length, chunks_per_sequence),
            )
            if batch.runs and num_sequences < batch.count:
                insort(batches, batch._replace(count=batch.count - num_sequences))
            count -= num_sequences * chunks_per_sequence
    return batches


def _extend_batch(
    batch: SequenceBatch, num_sequences: int, length: int, num_chunks: int
) -> SequenceBatch:
    return SequenceBatch(
        batch.room - length * num_chunks,
        num_sequences,
        (*batch.runs, (length, num_chunks)),
    )
