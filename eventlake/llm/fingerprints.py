"""Similarity digests of texts: short fingerprints that tell how much two texts share.

Every window of 64 bytes is ranked by how rarely texts have a window of its
entropy. Windows that are the rarest of many neighbourhoods are the text's
features; they are what unrelated texts are least likely to share. Each feature
sets five bits of a 256-byte Bloom filter, and a full filter is followed by the
next one. Two fingerprints are compared filter by filter: the overlap of bits
beyond what chance gives, as a share of the most there could be.

Null text counts as empty. A text without a feature (shorter than a window, or
too uniform) is one feature as a whole, so equal texts have equal fingerprints
whatever their length; the likeness of equal fingerprints is 1. Fingerprints
depend on the text alone, so those of different tables compare.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

WINDOW = 64
# A window is a feature if it is the rarest of at least this many neighbourhoods of 64 windows.
POPULAR = 16
FILTER_BYTES = 256
FILTER_FEATURES = 160
FEATURE_BITS = 5
# Entropies of prose windows, in bits a byte, lie around this mean; rarity is the distance from it.
USUAL_ENTROPY = 4.0
# Windows below this entropy (runs and tables of few characters) say little about a text.
LEAST_ENTROPY = 1.5
# Texts are worked through in pieces of this many bytes, so memory does not grow with their length.
PIECE = 1 << 16

_counts = np.arange(WINDOW + 1)
# 2^20 * (c log2 c - (c-1) log2 (c-1)): what the c-th copy of a byte adds to a window's sum.
_plogp = np.concatenate([[0.0], _counts[1:] * np.log2(_counts[1:])])
_ADDED = np.concatenate([[0], np.round((_plogp[1:] - _plogp[:-1]) * 2**20)]).astype(np.int64)
_FACTORS = np.array([xxhash.xxh3_64_intdigest(b"window", i) | 1 for i in range(WINDOW)], dtype=np.uint64)


def _entropy_sums(x: np.ndarray) -> np.ndarray:
    """For each window, the sum of c log2 c over the counts c of its bytes (times 2^20), by what enters and leaves."""
    n = len(x)
    order = np.argsort(x, kind="stable")
    keys = x[order].astype(np.int64) * (4 * n) + order
    place = np.arange(n)
    enter, leave = np.empty(n, np.int64), np.empty(n, np.int64)
    # Copies of a byte within the 64 positions up to it, and from it on; there are at most 64.
    enter[order] = _ADDED[place - np.searchsorted(keys, keys - (WINDOW - 1)) + 1]
    leave[order] = _ADDED[np.searchsorted(keys, keys + WINDOW) - place]
    total = np.cumsum(enter)[WINDOW - 1 :]
    total[1:] -= np.cumsum(leave)[: n - WINDOW]
    return total


def _rarest(rank: np.ndarray) -> np.ndarray:
    """How many neighbourhoods of 64 windows (or all, if fewer) each window is the first rarest of."""
    n = len(rank)
    low = rank * (1 << 20) + np.arange(n)
    size, span = min(WINDOW, n), 1
    while span * 2 <= size:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    if span < size:
        low = np.minimum(low[: len(low) - (size - span)], low[size - span :])
    return np.bincount(low & ((1 << 20) - 1), minlength=n)


def features(data: bytes) -> np.ndarray:
    """64-bit hashes of a text's features, in order."""
    found = []
    step = PIECE - 3 * WINDOW  # pieces overlap by what the first and last windows need to know
    for a in range(0, max(1, len(data) - 3 * WINDOW), step):
        x = np.frombuffer(data, np.uint8, min(PIECE, len(data) - a), a)
        if len(x) < WINDOW:
            break
        entropy = np.log2(WINDOW) - _entropy_sums(x) / (WINDOW * 2.0**20)
        rank = np.where(entropy < LEAST_ENTROPY, 1 << 20, (1 << 19) - np.round(np.abs(entropy - USUAL_ENTROPY) * 2**16)).astype(np.int64)
        at = np.flatnonzero((_rarest(rank) >= min(POPULAR, max(1, len(rank) - WINDOW + 1))) & (entropy >= LEAST_ENTROPY))
        # A window belongs to the piece in which its whole neighbourhood lies.
        first = 0 if a == 0 else WINDOW
        last = len(x) if a + PIECE >= len(data) else step + WINDOW
        at = at[(at >= first) & (at < last)]
        windows = np.lib.stride_tricks.sliding_window_view(x, WINDOW)[at].astype(np.uint64)
        h = (windows * _FACTORS).sum(1, dtype=np.uint64)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(h ^ (h >> np.uint64(32)))
    found = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return found if len(found) else np.array([xxhash.xxh3_64_intdigest(data)], np.uint64)


def fingerprint(text: str | None) -> str:
    """The chained filters of a text, in base 64."""
    h = features((text or "").encode("utf-8", "replace"))
    chain = np.arange(len(h)) // FILTER_FEATURES
    bits = np.zeros((int(chain[-1]) + 1, FILTER_BYTES * 8), np.uint8)
    for k in range(FEATURE_BITS):
        bits[chain, ((h >> np.uint64(11 * k)) & np.uint64(FILTER_BYTES * 8 - 1)).astype(np.int64)] = 1
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode("ascii")


def likeness(a: str | None, b: str | None) -> float:
    """From 0 (no more in common than by chance) to 1: the mean best match of the shorter chain's filters."""
    if not a or not b:
        return 0.0
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(s), np.uint64).reshape(-1, FILTER_BYTES // 8) for s in (a, b))
    if (len(x), a) > (len(y), b):
        x, y = y, x
    size = FILTER_BYTES * 8
    full_y = np.bitwise_count(y).sum(1, dtype=np.int64)
    scores, weights = [], np.bitwise_count(x).sum(1, dtype=np.int64)
    for row, full in zip(x, weights):
        shared = np.bitwise_count(y & row).sum(1, dtype=np.int64)
        most = np.minimum(full_y, full)
        # Random bits agree in full * full_y / size places; a third of the rest must be passed to count.
        chance = full * full_y / size
        least = chance + 0.3 * (most - chance)
        scores.append(float(np.clip((shared - least) / np.maximum(most - least, 1e-9), 0, 1).max()))
    return float(np.average(scores, weights=weights))


def fingerprint_column(text: str) -> Column:
    """The fingerprint of the text in a column."""

    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return made(F.col(text))


def likeness_column(a: str, b: str) -> Column:
    """The likeness of the fingerprints in two columns; 0 if one is null."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype=float)

    return compared(F.col(a), F.col(b))
