"""Score documents by how much better a target corpus predicts them than the corpus at large.

Two bigram models with one vocabulary and the same smoothing are counted: one
over the target documents, one over all documents. A document's score is the
difference of its cross-entropies under the two, in bits a word; below 0 it
reads more like the target.

Every word and every word pair of every document has a count of its own, under a
64-bit hash. Texts are read once and kept as blocks of small word numbers. A
block sends each of its different words and pairs once, with its own counts, to
the slice of all hashes that it falls in, and gets back the counts of the whole
corpus. So a frequent word costs one entry a block, and slices grow in number
with the corpus, not in size. Counts are kept for two folds of the documents, and
a document is judged without the counts of its own fold, so that none is
predicted from itself.

Null text and text without a word have no score (null) and no words. Repeated
rows count each time and get equal scores. Without target documents all scores
are null. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.near_duplicates import row_key
from eventlake.plans.session import saved
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

_WORD = re.compile(r"[^\W_]+")
# How much a pair's own share counts against its second word's share.
OWN = 0.6
# Words of a block of texts; a longer text has a block of its own.
BLOCK = 1 << 20
# Words of the corpus, at most, for each slice of the hashes.
SLICE = 1 << 21
# Counts are kept apart by fold (0, 1) and by whether a document belongs to the target.
PARTS = 4

ONE = np.uint64(1)
# An odd factor, so that a pair's hash depends on the order of its words.
FIRST = np.uint64(0x9E3779B97F4A7C15)
MARK = np.uint64(xxhash.xxh3_64_intdigest("")) | ONE


def tokens(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def fold_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("fold"), doc_id), F.lit(2)).cast("int")


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs, highest bytes together, after a letter for their type."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = small.view(np.uint8).reshape(-1, small.itemsize).T
    return small.dtype.char.encode() + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    kind = np.dtype(chr(data[0]))
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel().astype(np.int64)


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts, most of them small, in a byte each; those from 255 on follow whole."""
    large = counts[counts >= 255].astype(np.int64)
    return zstandard.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes() + len(large).to_bytes(8, "little"), 1)


def unpacked_counts(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    large = int.from_bytes(data[-8:], "little")
    end = len(data) - 8 * (large + 1)
    counts = np.frombuffer(data, np.uint8, end).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.int64, large, end)
    return counts


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as the steps between them."""
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).astype(np.uint64), dtype=np.uint64)


def text_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of the ``texts`` (``of, doc_id, fold, text``): every word as its number in the block's vocabulary, 0 before each text."""

    def block(rows: list[tuple], texts: list[np.ndarray], vocabulary: dict[str, int]) -> pd.DataFrame:
        owners, ids, folds = zip(*rows)
        return pd.DataFrame({
            "owners": [np.array(owners, np.int64).tobytes()],
            "ids": [list(ids)],
            "folds": [packed(np.array(folds))],
            "lengths": [packed(np.array([len(t) for t in texts]))],
            "words": [packed(np.concatenate(texts))],
            "vocabulary": [np.array([xxhash.xxh3_64_intdigest(w) for w in vocabulary], np.uint64).tobytes()],
        })

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, texts, size = [], [], 0
        for batch in batches:
            for of, doc_id, fold, text in zip(batch["of"], batch["doc_id"], batch["fold"], batch["text"]):
                found = tokens(text)
                if not found:
                    continue
                if texts and size + len(found) >= BLOCK:
                    yield block(rows, texts, vocabulary)
                    rows, texts, size = [], [], 0
                if not texts:
                    vocabulary = defaultdict(None, {"": 0})
                    vocabulary.default_factory = vocabulary.__len__
                rows.append((of, doc_id, fold))
                texts.append(np.fromiter(map(vocabulary.__getitem__, ["", *found]), np.uint32, len(found) + 1))
                size += len(found) + 1
        if texts:
            yield block(rows, texts, vocabulary)

    schema = "owners binary, ids array<string>, folds binary, lengths binary, words binary, vocabulary binary"
    return texts.mapInPandas(read, schema).withColumn("block", F.monotonically_increasing_id())


def with_target(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``chosen`` to the ``blocks``: the places of their texts whose document is in ``target`` (``doc_id``)."""
    ids = target.select(F.col("doc_id").cast("string").alias("id"))
    places = blocks.select("block", F.posexplode("ids").alias("place", "id")).join(ids, "id", "left_semi")
    # Saved, so that its size is known when it is joined.
    chosen = saved(places.groupBy("block").agg(F.collect_list("place").alias("chosen")), "target-places")
    return blocks.drop("ids").join(chosen, "block", "left")


class Texts:
    """One block's texts, with the hashes of its different words and pairs in ascending order."""

    def __init__(self, row) -> None:
        self.owners = np.frombuffer(row.owners, np.int64)
        vocabulary = np.frombuffer(row.vocabulary, np.uint64)
        self.size = len(vocabulary)
        self.words, lengths = unpacked(row.words), unpacked(row.lengths)
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.fold = unpacked(row.folds)
        # Where a word follows another, or the mark before its text.
        follows = np.ones(len(self.words), bool)
        follows[np.cumsum(lengths) - lengths] = False
        self.seconds = np.flatnonzero(follows)
        pairs, self.pair = np.unique(self.words[self.seconds - 1] * self.size + self.words[self.seconds], return_inverse=True)
        self.a, self.b = np.divmod(pairs, self.size)
        # The last bit tells words from pairs.
        hashes = np.concatenate([vocabulary | ONE, (vocabulary[self.a] * FIRST + vocabulary[self.b]) & ~ONE])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """This block's own counts of each hash, by part; the texts at the places ``chosen`` belong to the target."""
        part = self.fold * 2
        part[chosen] += 1
        part = part[self.text]
        words = np.bincount(self.words * PARTS + part, minlength=self.size * PARTS)
        pairs = np.bincount(self.pair * PARTS + part[self.seconds], minlength=len(self.a) * PARTS)
        return np.concatenate([words, pairs]).reshape(-1, PARTS)[self.order]

    def bits(self, counts: np.ndarray, totals: np.ndarray, vocabulary_size: int) -> pd.DataFrame:
        """Cross-entropies of each text, from the whole corpus's ``counts`` of each hash."""
        known = np.empty_like(counts)
        known[self.order] = counts
        words, pairs = known[: self.size], known[self.size :]
        n = np.bincount(self.text[self.seconds], minlength=len(self.owners))
        found = pd.DataFrame({"of": self.owners, "n": n, "target": np.nan, "corpus": np.nan})
        fold = self.fold[self.text[self.seconds]]
        for own in range(2):
            # Counts of the other fold: its documents outside the target, and those in it.
            rest, target = 2 * (1 - own), 2 * (1 - own) + 1
            if not totals[target]:
                continue
            here = fold == own
            text = self.text[self.seconds][here]
            judged = np.unique(text)
            for name, parts in (("target", [target]), ("corpus", [rest, target])):
                word, pair = words[:, parts].sum(1), pairs[:, parts].sum(1)
                # One more word than the corpus has stands for those it lacks.
                share = (word + 0.5) / (totals[parts].sum() + 0.5 * (vocabulary_size + 1))
                bits = -np.log2(OWN * pair / np.maximum(word[self.a], 1) + (1 - OWN) * share[self.b])
                sums = np.bincount(text, bits[self.pair[here]], len(n))
                found.loc[judged, name] = sums[judged] / n[judged]
        return found


def corpus_counts(blocks: DataFrame, slices: int) -> DataFrame:
    """``block, slice, counts, words``: for each block's hashes, in their order, the counts over all blocks.

    One row of each slice has in ``words`` how many different words fall in it, and how often they occur by part.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                texts = Texts(row)
                counts = texts.counts(np.array([] if row.chosen is None else row.chosen, np.int64))
                falls = ((texts.hashes >> np.uint64(33)) * np.uint64(slices)) >> np.uint64(31)
                found, start = np.unique(falls, return_index=True)
                ends = [*start[1:], len(falls)]
                yield pd.DataFrame({
                    "block": row.block,
                    "slice": found.astype(np.int64),
                    "hashes": [packed_hashes(texts.hashes[a:b]) for a, b in zip(start, ends)],
                    "counts": [packed_counts(counts[a:b].ravel()) for a, b in zip(start, ends)],
                })

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpacked_hashes(h) for h in asked["hashes"]]
        found, at = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.concatenate([unpacked_counts(c) for c in asked["counts"]]).reshape(-1, PARTS)
        sums = np.column_stack([np.bincount(at, counts[:, p], len(found)) for p in range(PARTS)]).astype(np.int64)
        ends = np.cumsum([len(h) for h in hashes])
        told = [packed_counts(sums[at[b - len(h) : b]].ravel()) for h, b in zip(hashes, ends)]
        # The mark before each text isn't a word.
        words = sums[(found & ONE == ONE) & (found != MARK)]
        return pd.DataFrame({
            "block": asked["block"], "slice": asked["slice"], "counts": told,
            "words": [[len(words), *words.sum(0)]] + [None] * (len(asked) - 1),
        })

    asked = blocks.mapInPandas(ask, "block long, slice long, hashes binary, counts binary")
    return asked.groupBy("slice").applyInPandas(add_up, "block long, slice long, counts binary, words array<long>")


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``n_words, target_bits, corpus_bits, score`` to ``docs`` (``doc_id, text``); columns of these names are replaced.

    The background model is counted over all of ``docs``, the target model over those whose ``doc_id`` is in ``target``.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    texts = docs.select(key.alias("of"), F.col("doc_id").cast("string").alias("doc_id"), fold_of(F.col("doc_id")).alias("fold"), "text")
    blocks = saved(text_blocks(texts), "text-blocks")
    # No fewer slices than shuffle partitions, so that all of them have work.
    fewest = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(fewest, blocks.count() * BLOCK // SLICE + 1)
    counts = saved(corpus_counts(with_target(blocks, target), slices), "corpus-counts")
    size, *totals = counts.agg(*[F.coalesce(F.sum(F.col("words")[i]), F.lit(0)) for i in range(PARTS + 1)]).first()
    totals = np.array(totals, np.int64)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        told = rows[rows["slice"].notna()].sort_values("slice")
        whole = np.concatenate([unpacked_counts(c) for c in told["counts"]]).reshape(-1, PARTS)
        return Texts(next(rows[rows["slice"].isna()].itertuples())).bits(whole, totals, size)

    both = blocks.drop("ids").unionByName(counts.drop("words"), allowMissingColumns=True)
    judged = both.groupBy("block").applyInPandas(judge, "of long, n long, target double, corpus double")
    # Repeated rows have one key and equal scores.
    found = judged.groupBy(F.col("of").alias("_of")).agg(
        F.max("n").alias("_words"), F.max("target").alias("_target"), F.max("corpus").alias("_corpus")
    )
    added = ["n_words", "target_bits", "corpus_bits", "score"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    # Numbered names keep the joined columns apart from any that the table has.
    left = docs.select(*[c.alias(f"c{i}") for i, c in enumerate(kept)], key.alias("_key"))
    names = [c for c in docs.columns if c not in added]
    return left.join(found, F.col("_key") == F.col("_of"), "left").select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(names)],
        F.coalesce("_words", F.lit(0)).alias("n_words"), F.col("_target").alias("target_bits"),
        F.col("_corpus").alias("corpus_bits"), (F.col("_target") - F.col("_corpus")).alias("score"),
    )
