"""Tell the language of a text from its bytes, with a small convolutional network.

Texts are cut into windows of a fixed number of UTF-8 bytes. Filters of several
widths run over each window, the highest answer of every filter is kept, and a
softmax layer turns these into the chances of the languages. A document's score
is the mean over all its windows, by their length.

The network is trained in numpy on the driver, on a bounded sample: at most
``per_language`` excerpts of each label. It is then applied to whole texts.
Null text, and text without any letter, is ``und`` with score 0; so is every
text when there was nothing to learn from. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
BLANK = 0x20
# Windows judged at once, so that a block's answers stay in the processor's cache.
BLOCK = 128
_LATIN_LETTER = re.compile("[A-Za-z]")


@dataclass
class ByteNetwork:
    """``filters[w]`` has, for each place in a filter of width w, the weight of every byte value."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``size`` bytes, padded with blanks; the text and the length of each row."""
    lengths = np.array([len(t) for t in texts])
    rows = -(-lengths // size)
    data = b"".join(t.ljust(n * size, b" ") for t, n in zip(texts, rows.tolist()))
    of = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)
    return np.frombuffer(data, np.uint8).reshape(-1, size), of, np.minimum(lengths[of] - place * size, size)


def train(samples: list[tuple[str, str]], epochs: int = 10, rate: float = 0.02, seed: int = 3) -> ByteNetwork:
    """Train on ``(text, language)`` pairs by Adam; crops of all lengths make it fit for short texts too."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in samples})
    texts = [t.encode("utf-8") for t, _ in samples]
    truth = np.array([languages.index(lang) for _, lang in samples])
    p = {f"f{w}": rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    p["out"] = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    p["bias"] = np.zeros(len(languages), np.float32)
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    spread = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            size = int(np.exp(rng.uniform(np.log(24), np.log(WINDOW))))
            starts = [int(rng.integers(0, max(1, len(texts[i]) - size + 1))) for i in batch]
            data = b"".join(texts[i][s : s + size].ljust(size, b" ") for i, s in zip(batch, starts))
            x = np.frombuffer(data, np.uint8).reshape(len(batch), size)
            pooled, at = [], []
            for w in WIDTHS:
                answers = sum(p[f"f{w}"][j][x[:, j : size - w + 1 + j]] for j in range(w))
                best = answers.argmax(1)
                at.append(best)
                pooled.append(np.take_along_axis(answers, best[:, None], 1)[:, 0])
            h = np.concatenate(pooled, 1)
            z = h @ p["out"] + p["bias"]
            z = np.exp(z - z.max(1, keepdims=True))
            z /= z.sum(1, keepdims=True)
            z[np.arange(len(batch)), truth[batch]] -= 1
            z /= len(batch)
            back = z @ p["out"].T
            grad = {"out": h.T @ z, "bias": z.sum(0)}
            for k, (w, best) in enumerate(zip(WIDTHS, at)):
                g = np.zeros_like(p[f"f{w}"])
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(w):
                    seen = np.take_along_axis(x, best + j, 1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)), part)
                grad[f"f{w}"] = g
            step += 1
            lr = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                p[k] -= lr * mean[k] / (np.sqrt(spread[k]) + 1e-8)
    return ByteNetwork(languages, {w: p[f"f{w}"] for w in WIDTHS}, p["out"], p["bias"])


class Judge:
    """A network ready for large batches: filters are tabled by byte pair, so that each step of a filter is a lookup."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        pairs = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        self.tables = {}
        for w, f in net.filters.items():
            self.tables[w] = [pairs(f[j], f[j + 1]) if j + 1 < w else f[j] for j in range(0, w, 2)]

    def _chances(self, x: np.ndarray) -> np.ndarray:
        pair = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
        size, pooled = x.shape[1], []
        for w, tables in self.tables.items():
            n = size - w + 1
            answers = None
            for j, table in enumerate(tables):
                source = pair if len(table) == 65536 else x
                found = table.take(source[:, 2 * j : 2 * j + n], axis=0, mode="wrap")
                answers = found if answers is None else np.add(answers, found, out=answers)
            pooled.append(answers.max(1))
        z = np.concatenate(pooled, 1) @ self.net.weights + self.net.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def languages(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each whole text and its score."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and has_letter(t)]
        if not known or not self.net.languages:
            return names, scores
        total = np.zeros((len(known), len(self.net.languages)))
        x, of, lengths = _windows([texts[i].encode("utf-8", "replace") for i in known], WINDOW)
        for a in range(0, len(x), BLOCK):
            part = slice(a, a + BLOCK)
            np.add.at(total, of[part], self._chances(x[part]) * lengths[part, None])
        total /= total.sum(1, keepdims=True)
        for i, row in zip(known, total):
            names[i], scores[i] = self.net.languages[int(row.argmax())], float(row.max())
        return names, scores


def has_letter(text: str) -> bool:
    return bool(_LATIN_LETTER.search(text)) or any(map(str.isalpha, text))


def fit(labelled: DataFrame, per_language: int = 1000) -> ByteNetwork:
    """Train on rows of ``doc_id, text, lang``; rows without text or label are left out.

    At most ``per_language`` excerpts of each label are used, chosen by hash,
    so the sample does not grow with the table.
    """
    draw = F.xxhash64("doc_id", "text")
    start = F.pmod(draw, F.greatest(F.length("text") - 2 * WINDOW, F.lit(1))) + 1
    excerpts = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "lang", draw.alias("draw"), F.substring(F.col("text"), start.cast("int"), F.lit(2 * WINDOW)).alias("excerpt")
    )
    # Of a frequent language only the lowest draws are ranked, some four times as many as are used.
    counts = excerpts.groupBy(F.col("lang").alias("of")).count()
    near = F.col("draw") / 2.0**63 < 8.0 * per_language / F.col("count") - 1
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sample = excerpts.join(counts, (F.col("lang") == F.col("of")) & near).withColumn("place", place).where(F.col("place") <= per_language).orderBy("lang", "place")
    pairs = [(r["excerpt"], r["lang"]) for r in sample.select("excerpt", "lang").collect()]
    pairs = [(t, lang) for t, lang in pairs if has_letter(t)]
    if not pairs:
        return ByteNetwork([], {}, np.zeros((0, 0)), np.zeros(0))
    return train(pairs)


def identify(docs: DataFrame, net: ByteNetwork, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the columns ``lang`` (a learned label or ``und``) and ``score`` (0 to 1); columns of these names are replaced."""

    @F.pandas_udf("lang string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = Judge(net)
        for texts in batches:
            found, sure = [], []
            for a in range(0, len(texts), 256):
                names, scores = judge.languages(texts.iloc[a : a + 256].tolist())
                found += names
                sure += scores
            yield pd.DataFrame({"lang": found, "score": sure})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (lang, score)]
    rows = docs.select(*kept, judged(F.col(text)).alias("_judged"))
    return rows.select(*kept, F.col("_judged.lang").alias(lang), F.col("_judged.score").alias(score))
