"""Which piece lengths share a training sequence, worked out on the histogram of lengths.

The configuration linear program has a variable for each way of filling a sequence and a
covering constraint for each length. Multiplicative weights solve it: a length's price falls
as it gets covered, and a knapsack over the prices finds the next fillings. What all rounds used
adds up to a fractional solution, which is scaled to cover all pieces and rounded down. Best fit
decreasing places what remains, in the gaps first; where it needs no more sequences on its own,
its plan is taken. All steps work on counts per length, so the effort depends on the sequence
length, not on the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: A filling: how often each length occurs in it.
Filling = tuple[tuple[int, int], ...]

ROUNDS = 200      # price updates
STEEPNESS = 0.1   # how fast a price falls with coverage
NEAR_BEST = 0.9999  # fillings worth that share of the best one are used too


def _best_values(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room, the value of the best multiset of lengths that fits, and one length of it."""
    value = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    ends = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        options = value[room - lengths[:ends[room]]] + prices[:ends[room]]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], taken[room] = options[best], lengths[best]
        else:
            value[room] = value[room - 1]
    return value, taken


def _fractional(need: dict[int, int], capacity: int) -> dict[Filling, float]:
    """How many sequences use each filling, in fractions, so that every length is covered."""
    lengths = np.array(sorted(need), np.int64)
    wanted = np.array([need[n] for n in lengths.tolist()], float)
    row = {n: i for i, n in enumerate(lengths.tolist())}
    covered, used = np.zeros(len(lengths)), defaultdict(float)
    for _ in range(ROUNDS):
        prices = lengths / capacity * np.exp(-STEEPNESS * (covered - covered.min()))
        value, taken = _best_values(lengths, prices, capacity)
        taken = taken.tolist()
        worth = prices + value[capacity - lengths]
        fillings = {}
        for first in lengths[worth >= NEAR_BEST * value[capacity]].tolist():
            filling, room = Counter([first]), capacity - first
            while room > 0:
                if taken[room]:
                    filling[taken[room]] += 1
                room -= taken[room] or 1
            fillings[tuple(sorted(filling.items()))] = min(need[n] / a for n, a in filling.items())
        gain = np.zeros(len(lengths))
        for filling, amount in fillings.items():
            for n, a in filling:
                gain[row[n]] += a * amount
        gain /= wanted
        step = 1 / gain.max()
        covered += step * gain
        for filling, amount in fillings.items():
            used[filling] += step * amount
    # A length that no filling reached is left to best fit.
    scale = 1 / covered[covered > 0].min()
    return {filling: scale * amount for filling, amount in used.items()}


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each; together they hold every piece once."""
    need = {n: c for n, c in histogram.items() if c > 0}
    plain = _best_fit(Counter(need), {}, capacity)
    if not need:
        return plain
    left, bins = Counter(need), Counter()
    for filling, amount in sorted(_fractional(need, capacity).items(), key=lambda f: (-f[1], f[0])):
        copies = min(int(amount), *(left[n] // a for n, a in filling))
        if copies:
            bins[filling] = copies
            left.subtract({n: a * copies for n, a in filling})
    return min(_best_fit(left, bins, capacity), plain, key=lambda p: sum(copies for _, copies in p))


def _best_fit(left: Counter, bins: dict[Filling, int], capacity: int) -> list[tuple[Filling, int]]:
    """Place the remaining pieces, longest first, each where the least room stays."""
    by_room: dict[int, Counter] = defaultdict(Counter)
    for filling, copies in bins.items():
        by_room[capacity - sum(n * a for n, a in filling)][filling] += copies
    for length in sorted(left, reverse=True):
        pieces = left[length]
        while pieces:
            room = min((r for r, b in by_room.items() if r >= length and b), default=None)
            if room is None:  # open new sequences, each filled with this length alone
                each = capacity // length
                for size, copies in ((each, pieces // each), (pieces % each, 1)):
                    if size and copies:
                        by_room[capacity - size * length][((length, size),)] += copies
                break
            filling, copies = by_room[room].popitem()
            used = min(copies, pieces)
            if copies > used:
                by_room[room][filling] = copies - used
            more = Counter(dict(filling))
            more[length] += 1
            by_room[room - length][tuple(sorted(more.items()))] += used
            pieces -= used
    return [(filling, copies) for b in by_room.values() for filling, copies in b.items() if copies]


class Slots:
    """Where the pieces of each length go: the k-th piece of a length has one place."""

    def __init__(self, fillings: list[tuple[Filling, int]]):
        rows: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        begins: Counter = Counter()
        self.sequences = 0
        for filling, copies in fillings:
            offset = 0
            for length, times in filling:
                rows[length].append((begins[length], self.sequences, times, offset))
                begins[length] += times * copies
                offset += times * length
            self.sequences += copies
        self.rows = {length: np.array(r, np.int64).T for length, r in rows.items()}

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces that have these lengths and ranks among their like."""
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            n = int(length[at[0]])
            begin, first, times, shift = self.rows[n]
            row = np.searchsorted(begin, rank[at], "right") - 1
            copy, nth = np.divmod(rank[at] - begin[row], times[row])
            sequence[at], offset[at] = first[row] + copy, shift[row] + nth * n
        return sequence, offset
