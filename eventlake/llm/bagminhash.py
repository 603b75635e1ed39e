"""Weighted MinHash signatures of bags of shingles, and the exact overlap of two bags.

Each shingle owns a Poisson process of points over its possible weights (its
number of occurrences): a point has an arrival time, a weight at which it
starts to count, and one register of the signature. A bag keeps, for every
register, the earliest point that its weights reach. Two bags agree in a
register with the probability of their weighted Jaccard similarity.

Weights are cut into the levels 0-1, 1-2, 2-4, 4-8 and so on, each with a
process of its own, so that frequent shingles cost a few levels, not one process
for each occurrence. Only points before a time limit are made, early enough to
leave most of the process out and late enough to fill nearly every signature;
where a register stays empty the limit is raised.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
REGISTERS = 128
# Word hashes that a task keeps before it starts anew.
KEPT_WORDS = 400_000
_WORD = re.compile(r"[^\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Turns texts into their shingles' hashes; remembers the hashes of words."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.hashes = _Hashes()

    def shingles(self, text: str | None) -> np.ndarray:
        """One 64-bit hash for each run of ``words`` words in lower case; a shorter text is one shingle, an empty one none."""
        known = self.hashes
        found = _WORD.findall((text or "").lower())
        h = np.fromiter([known[w] for w in found], np.uint64, len(found))
        n = max(1, len(h) - self.words + 1) if len(h) else 0
        out = np.zeros(n, np.uint64)
        for j in range(min(self.words, len(h))):
            out = mix(out * _STEP + h[j : j + n])
        return out

    def bag(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles in order, and how often each occurs."""
        return np.unique(self.shingles(text), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: shared occurrences by all occurrences."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _processes(items: np.ndarray, counts: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, ...]:
    """One process for each weight level that an item reaches: its bag, level, random state and the item's weight."""
    parts = [(of, np.zeros(len(items)), np.ones(len(items)), mix(items + _STEP), counts)]
    level = 1
    while (more := counts > level).any():  # the level from `level` to twice that
        n = int(more.sum())
        salt = mix(np.array([level], np.uint64))
        parts.append((of[more], np.full(n, float(level)), np.full(n, 2.0 * level), mix(items[more] ^ salt), counts[more]))
        level *= 2
    return tuple(map(np.concatenate, zip(*parts)))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """A row of unsigned 32-bit registers for each bag; an empty bag's are all 0."""
    out = np.zeros((len(bags), registers), np.uint32)
    todo = np.array([k for k, (items, _) in enumerate(bags) if len(items)], dtype=np.int64)
    points = registers * (np.log(registers) + 3)
    while len(todo):
        items = np.concatenate([bags[k][0] for k in todo])
        counts = np.concatenate([bags[k][1] for k in todo])
        of = np.repeat(np.arange(len(todo)), [len(bags[k][0]) for k in todo])
        limit = points / np.bincount(of, weights=counts)
        of, low, high, state, reach = _processes(items, counts, of)
        time = np.zeros(len(of))
        times, cells, values = [], [], []
        while len(of):
            state = mix(state + _STEP)
            time = time - np.log(_uniform(state)) / (high - low)
            on = time <= limit[of]
            of, low, high, state, reach, time = of[on], low[on], high[on], state[on], reach[on], time[on]
            point = mix(state ^ _STEP)
            counted = low + _uniform(mix(point + _STEP)) * (high - low) < reach
            times.append(time[counted])
            cells.append(of[counted] * registers + (point[counted] % np.uint64(registers)).astype(np.int64))
            values.append(point[counted] >> np.uint64(32))
        times, cells, values = map(np.concatenate, (times, cells, values))
        last = np.argsort(-times, kind="stable")  # the earliest point of a register is written last
        full = np.zeros(len(todo) * registers, bool)
        full[cells] = True
        found = np.zeros(len(todo) * registers, np.uint32)
        found[cells[last]] = values[last]
        done = full.reshape(-1, registers).all(1)
        out[todo[done]] = found.reshape(-1, registers)[done]
        todo = todo[~done]
        points *= 2
    return out
