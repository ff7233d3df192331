"""Bin packing of a length histogram using the configuration linear program (LP).

A *configuration* specifies how many items of each length share one sequence. The LP minimizes the
number of sequences needed to cover the histogram, allowing fractional amounts of each configuration.
It is solved by multiplicative weights: a length's price decays exponentially as its demand is
covered, and a knapsack dynamic program finds the highest-value configurations at those prices. The
solution is then rounded, and the remaining items are packed by best-fit decreasing.

The running time depends only on the capacity, not on the number of items.
"""

from collections import Counter, defaultdict

import numpy as np

# (length, item count) pairs, longest first.
Configuration = tuple[tuple[int, int], ...]

MAX_PRICINGS = 200
# The fraction of a length's demand that one pricing iteration may cover, and the rate at which its price then decays.
_STEP_SIZE = 0.5
_DECAY = 0.1
# All configurations within this relative tolerance of the best value have their amounts increased together.
_TOLERANCE = 0.04
# Long items are the hardest to place, so their initial price per token is slightly higher.
_LONG_PIECE_BIAS = 1.05
_TOP_UP_ROUNDS = 4


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, given ``counts[length]`` items of each length up to the capacity."""
    capacity = len(counts) - 1
    solution = sorted(
        (entry for entry in solve_lp_relaxation(counts).items() if entry[1] >= 0.5),
        reverse=True,
    )
    # The last iterations produce the configurations with the most slack, and best fit often packs their items better.
    plans = (
        _round_solution(
            [
                (config, scale * amount)
                for config, amount in solution
                if _remaining_capacity(config, capacity) <= max_slack
            ],
            counts,
        )
        for scale, max_slack in (
            (1, capacity),
            (1, capacity // 64),
            (1, 0),
            (0.9, 0),
            (0.5, 0),
        )
    )
    return min(plans, key=Counter.total)


def solve_lp_relaxation(counts: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration amounts that cover the histogram as far as ``MAX_PRICINGS`` iterations allow."""
    capacity = len(counts) - 1
    demand = counts.astype(np.float64)
    prices = np.arange(capacity + 1) ** _LONG_PIECE_BIAS * (counts > 0)
    solution = defaultdict(float)
    for _ in range(MAX_PRICINGS):
        if not prices.any():
            break
        configs = _solve_pricing_problem(prices)
        amounts, covered = _allocate_within_limits(
            configs, np.minimum(demand, np.maximum(_STEP_SIZE * counts, 1))
        )
        for config, amount in zip(configs, amounts.tolist()):
            solution[config] += amount
        demand -= covered
        prices *= np.exp(-_DECAY * covered / np.maximum(counts, 1)) * (demand >= 0.5)
    return solution


def _solve_pricing_problem(prices: np.ndarray) -> list[Configuration]:
    """Return the best configuration containing each priced length, if it is within ``_TOLERANCE`` of the optimum."""
    capacity = len(prices) - 1
    reversed_prices = prices[::-1].copy()
    best_values = np.zeros(capacity + 1)
    packings = [{}]
    for size in range(1, capacity + 1):
        candidates = best_values[:size] + reversed_prices[capacity - size : capacity]
        rest = int(candidates.argmax())
        best_values[size] = candidates[rest]
        packings.append(
            _add_pieces(packings[rest], size - rest, 1)
            if prices[size - rest]
            else packings[rest]
        )
    totals = np.where(prices > 0, prices + best_values[::-1], 0)
    lengths = np.flatnonzero(totals >= (1 - _TOLERANCE) * totals.max()).tolist()
    return list(
        dict.fromkeys(
            _to_configuration(_add_pieces(packings[capacity - length], length, 1))
            for length in lengths
        )
    )


def _allocate_within_limits(
    configs: list[Configuration], limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return configuration amounts that jointly satisfy the per-length limits, and the item counts they cover."""
    config_ids, lengths, n_items = np.array(
        [(i, *entry) for i, config in enumerate(configs) for entry in config]
    ).T
    starts = np.searchsorted(config_ids, np.arange(len(configs)))
    amounts = np.zeros(len(configs))
    remaining = limits

    def compute_usage(allocation: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, allocation[config_ids] * n_items, len(limits))

    for _ in range(_TOP_UP_ROUNDS):
        requested = np.minimum.reduceat(remaining[lengths] / n_items, starts)
        granted = requested * np.minimum.reduceat(
            np.minimum(remaining / (compute_usage(requested) + 1e-12), 1)[lengths],
            starts,
        )
        amounts = amounts + granted
        remaining = np.maximum(remaining - compute_usage(granted), 0)
    return amounts, limits - remaining


def _round_solution(
    solution: list[tuple[Configuration, float]], counts: np.ndarray
) -> Counter[Configuration]:
    """Round each amount to an integer, capped by the available items, then pack the remainder by best fit."""
    remaining, plan = counts.tolist(), Counter()
    for config, amount in solution:
        if n_sequences := min(
            round(amount), *(remaining[length] // n_items for length, n_items in config)
        ):
            plan[config] = n_sequences
            for length, n_items in config:
                remaining[length] -= n_sequences * n_items
    return fill_by_best_fit(plan, remaining)


def fill_by_best_fit(
    plan: Counter[Configuration], counts: list[int]
) -> Counter[Configuration]:
    """Add items to a plan by best-fit decreasing. Sequences with the same configuration are filled in bulk."""
    capacity = len(counts) - 1
    by_slack = [Counter() for _ in counts]
    for config, n_sequences in plan.items():
        by_slack[_remaining_capacity(config, capacity)][config] = n_sequences
    by_slack[capacity][()] = sum(counts)
    nonempty = np.array([bool(configs) for configs in by_slack])
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            slack = length + int(nonempty[length:].argmax())
            config, available = by_slack[slack].popitem()
            n_items = min(slack // length, remaining)
            n_sequences = min(available, remaining // n_items)
            if n_sequences < available:
                by_slack[slack][config] = available - n_sequences
            by_slack[slack - n_items * length][
                _to_configuration(_add_pieces(dict(config), length, n_items))
            ] += n_sequences
            nonempty[slack], nonempty[slack - n_items * length] = (
                bool(by_slack[slack]),
                True,
            )
            remaining -= n_sequences * n_items
    return Counter(
        {
            config: n_sequences
            for configs in by_slack[:capacity]
            for config, n_sequences in configs.items()
        }
    )


def _add_pieces(
    counts_by_length: dict[int, int], length: int, n_items: int
) -> dict[int, int]:
    return counts_by_length | {length: counts_by_length.get(length, 0) + n_items}


def _to_configuration(counts_by_length: dict[int, int]) -> Configuration:
    return tuple(sorted(counts_by_length.items(), reverse=True))


def _remaining_capacity(config: Configuration, capacity: int) -> int:
    return capacity - sum(length * n_items for length, n_items in config)
