"""Chains of ordered matches between two texts, and word alignment along a chain."""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class BestBefore:
    """A Fenwick tree of prefix maxima: the best (score, match) at ranks below a given one."""

    def __init__(self, n: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (n + 1)

    def add(self, rank: int, score: float, match: int) -> None:
        rank += 1
        while rank < len(self.best):
            if score > self.best[rank][0]:
                self.best[rank] = (score, match)
            rank += rank & -rank

    def below(self, rank: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while rank > 0:
            found = max(found, self.best[rank])
            rank -= rank & -rank
        return found


def chains(x: np.ndarray, y: np.ndarray, weight: float, gap_cost: float) -> list[list[int]]:
    """Split matches (x[i], y[i]), given by ascending x, into chains that ascend in both texts.

    A match adds ``weight`` to the best chain that ends before it, less ``gap_cost`` for every
    word in between in either text; where that is a loss, it begins a chain of its own. Each
    match belongs to one chain at most, better chains choosing first.
    """
    ranks = np.unique(y, return_inverse=True)[1].tolist()
    tree, xs, ys = BestBefore(len(y)), x.tolist(), y.tolist()
    score, before, waiting = [0.0] * len(xs), [-1] * len(xs), []
    for i, (a, b, r) in enumerate(zip(xs, ys, ranks)):
        if waiting and xs[waiting[0]] < a:  # matches at the same word do not follow each other
            for j in waiting:
                tree.add(ranks[j], score[j] + gap_cost * (xs[j] + ys[j]), j)
            waiting = []
        top, j = tree.below(r)
        gain = top - gap_cost * (a + b)
        score[i], before[i] = (weight + gain, j) if gain > 0 else (weight, -1)
        waiting.append(i)
    free, found = [True] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            found.append(chain[::-1])
    return found


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Partner in ``b`` of each word of ``a``, or -1, between two known matches."""
    partner = np.full(len(a), -1)
    if len(a) == len(b):
        same = a == b
        if same.mean() >= 0.5 if len(a) else True:
            partner[same] = np.flatnonzero(same)
            return partner
    for i, j, n in SequenceMatcher(None, a.tolist(), b.tolist(), autojunk=False).get_matching_blocks():
        partner[i:i + n] = np.arange(j, j + n)
    return partner


def _aligned(a: np.ndarray, b: np.ndarray, known: list[tuple[int, int]]) -> np.ndarray:
    """Partner in ``b`` of each word of ``a``, or -1, given ascending matches."""
    steps = [(0, 0)]
    for x, y in known:
        if x > steps[-1][0] and y >= steps[-1][1] or (x, y) == (0, 0):
            steps.append((x, y))
    x, y = np.array([*steps, (len(a), len(b))]).T
    # Between matches at equal distance, words mostly agree in place: compare a whole run of them at once.
    turns = np.flatnonzero(np.diff(np.diff(x) == np.diff(y), prepend=False, append=False))
    partner = np.full(len(a), -1)

    def fill(k: int) -> None:
        found = _pairs(a[x[k]:x[k + 1]], b[y[k]:y[k + 1]])
        partner[x[k]:x[k + 1]] = np.where(found >= 0, found + y[k], -1)

    done = 0
    for low, high in zip(turns[::2], turns[1::2]):
        for k in range(done, low):
            fill(k)
        done = high
        same = a[x[low]:x[high]] == b[y[low]:y[high]]
        agree = np.diff(np.concatenate([[0], np.cumsum(same)])[x[low:high + 1] - x[low]])
        if (2 * agree >= np.diff(x[low:high + 1])).all():
            partner[x[low]:x[high]] = np.where(same, np.arange(y[low], y[high]), -1)
        else:
            for k in range(low, high):
                fill(k)
    for k in range(done, len(x) - 1):
        fill(k)
    return partner


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First characters of the words, and the characters after their last ones."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _stretches(gain: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Ranges of at least ``least`` words with the largest sums, best first, not overlapping.

    A range begins and ends with a word that agrees, and its sum is not negative.
    """
    if len(gain) < least:
        return []
    total = np.concatenate([[0.0], np.cumsum(gain)])
    begins = np.where(np.append(gain > 0, False), total, np.inf)[:len(total) - least]
    lowest = np.minimum.accumulate(begins)
    sums = np.where(gain[least - 1:] > 0, total[least:] - lowest, -np.inf)
    best = int(sums.argmax())
    if sums[best] < -1e-6:
        return []
    begin, end = int(np.flatnonzero(begins[:best + 1] == lowest[best])[-1]), best + least
    return [(begin, end), *_stretches(gain[:begin], least),
            *((end + i, end + j) for i, j in _stretches(gain[end:], least))]


def passages(left: str, right: str, anchors: list[tuple[int, int]], least: int, identity: float
             ) -> list[tuple[int, int, int, int, int, float]]:
    """Passages that two texts share, aligned word by word around matching places.

    ``anchors`` are characters at which equal words begin in both texts, in order. Returns start
    and end characters in both texts, the words in the left one, and the share that agrees.
    """
    (starts, ends), (others, other_ends) = _word_places(left), _word_places(right)
    names: dict[bytes, int] = {}
    # lower() of bytes changes A-Z only
    a, b = (np.array([names.setdefault(w, len(names)) for w in WORD.findall(t.encode("utf-8", "surrogatepass").lower())], np.int64)
            for t in (left, right))
    at = [{i: n for n, i in enumerate(s.tolist())} for s in (starts, others)]
    partner = _aligned(a, b, [(at[0][i], at[1][j]) for i, j in anchors if i in at[0] and j in at[1]])
    # Agreement adds one; a word without partner, on either side, takes away what keeps the
    # sum positive only at the wanted identity.
    loss = identity / (1 - identity)
    gain = np.where(partner >= 0, 1.0, -loss)
    matched = np.flatnonzero(partner >= 0)
    extra = np.diff(partner[matched]) - np.diff(matched)
    gain[matched[1:]] -= loss * np.maximum(extra, 0)
    out = []
    for begin, end in _stretches(gain, least):
        agree = partner[begin:end][partner[begin:end] >= 0]
        out.append((int(starts[begin]), int(ends[end - 1]), int(others[agree[0]]), int(other_ends[agree[-1]]), end - begin,
                    len(agree) / max(end - begin, int(agree[-1] - agree[0]) + 1)))
    return [p for p in out if p[-1] >= identity]
