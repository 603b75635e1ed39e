"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of vectors whose components ``x`` are counted in
steps of 1/256 (``floor(256 * x)``), so they are whole numbers and ties are real.
An anchor's positives are the rows of its own label with the highest scores.
A positive's negatives are the highest-scoring rows of other labels whose score
lies between two percentages of the positive's own.

All rows are searched, and the result is exact. Rows are kept in buckets of
similar length, and long buckets in blocks. A block holds a sorted list of unit
values for every coordinate. A score that an anchor has to reach bounds the
angle to it, and so the range of values that a row can have in the anchor's
largest coordinates. Only rows within all of these ranges are scored, and
a bucket that is too short for the score is skipped. The scores to reach come from
a bounded sample of rows: they are lower bounds, and leave nothing out.

Ties go to the lower id. Rows with a null id, label, vector or component, with an
infinite or NaN component, with another number of components than most
anchors, or longer than 2**28 steps take no part. Repeated rows count one
by one; an anchor id that repeats is searched once. A row is never a partner of
its own id. Without anchors or partners there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.plans.session import saved
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

STEPS = 256
LONGEST = 2.0**28
# Lengths in a bucket differ by this factor at most.
SPREAD = 1.1
# Rows of a block, and anchors that meet it in one task.
BLOCK, ANCHORS = 8192, 4096
# Rows that the first lower bounds of scores come from.
SAMPLE = 4096
# Coordinates of an anchor whose value ranges are intersected.
FOCUS = 4


class Block:
    """Rows with a sorted list of unit values for every coordinate."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        length = np.sqrt((self.vectors**2).sum(1))
        self.longest = length.max()
        unit = self.vectors / np.maximum(length, 1)[:, None]
        self.order = np.argsort(unit, axis=0, kind="stable")
        self.values = np.take_along_axis(unit, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all rows whose score with the anchor can be ``least`` or more, and of some others."""
        everything = np.arange(len(self.ids))
        length = np.sqrt((anchor**2).sum())
        if least <= 0:
            return everything
        if length * self.longest < least * (1 - 1e-9):
            return everything[:0]
        angle = np.arccos(min(1.0, least / (length * self.longest))) + 1e-6
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)), np.cos(np.maximum(own - angle, 0))
        within = np.zeros(len(everything), np.int8)
        for f, a, b in zip(focus, low, high):
            column = self.values[:, f]
            within[self.order[np.searchsorted(column, a - 1e-9) : np.searchsorted(column, b + 1e-9, "right"), f]] += 1
        return np.flatnonzero(within == len(focus))

    def best(self, anchor: pd.Series, same: bool, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every window of scores (``low, high``) of an anchor: its number, and ids and scores of the ``k`` best rows."""
        vector = np.asarray(anchor.vector, np.float64)
        at = self.reaching(vector, min(anchor.low))
        at = at[((self.labels[at] == anchor.label) == same) & (self.ids[at] != anchor.id)]
        kind = np.float64 if self.longest * np.sqrt((vector**2).sum()) < 2**53 else np.int64
        scores = (self.vectors[at].astype(kind, copy=False) @ vector.astype(kind)).astype(np.int64)
        for window, (low, high) in enumerate(zip(anchor.low, anchor.high)):
            found = np.flatnonzero((scores >= low) & (scores <= high))
            if len(found) > k:
                found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
            found = found[np.lexsort((self.ids[at[found]], -scores[found]))[:k]]
            yield window, self.ids[at[found]], scores[found]


class _Index:
    """All rows in buckets by length, with a sample of them for lower bounds."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        # Lengths lie between 1 and 2**28, so there are some 200 buckets at most.
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
        self.buckets = F.array(*[
            F.struct(F.lit(b["bucket"]).alias("bucket"), F.lit(-(-b["n"] // BLOCK)).alias("parts"), F.lit(b["longest"]).alias("longest"))
            for b in sizes
        ])
        self.parts = F.create_map(*[F.lit(v) for b in sizes for v in (b["bucket"], -(-b["n"] // BLOCK))])
        self.sample = rows.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()

    def search(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows for every window of the anchors ``asked`` (``id, label, vector, length, low, high``).

        Returns ``anchor_id, window, id, score, rank``; ``same`` tells whether rows
        of the anchor's label are meant, or all others.
        """
        sample = self.sample

        def raise_lows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = Block(sample)
            for batch in batches:
                lows = []
                for anchor in batch.itertuples(index=False):
                    found = [scores for _, _, scores in block.best(anchor, same, k)]
                    lows.append([int(s[-1]) if len(s) == k else int(low) for s, low in zip(found, anchor.low)])
                yield batch.assign(low=lows)

        asked = saved(asked.mapInPandas(raise_lows, asked.schema), "anchors")
        turns = -(-asked.count() // ANCHORS)
        right = asked.withColumn("to", F.explode(self.buckets)).where(F.col("length") * F.col("to.longest") * (1 + 1e-9) >= F.array_min("low"))
        right = right.select(
            F.col("to.bucket").alias("bucket"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("to.parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("id"), F.lit(max(turns, 1))).alias("turn"), "id", "label", "vector", "low", "high",
        )
        left = self.rows.select(
            "bucket", F.pmod(F.xxhash64("id"), self.parts[F.col("bucket")]).alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn") if turns > 1 else F.lit(0).cast("long").alias("turn"),
            "id", "label", "vector",
        )

        def search(block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(block) and len(anchors):
                rows = Block(block)
                for anchor in anchors.itertuples(index=False):
                    for window, ids, scores in rows.best(anchor, same, k):
                        found += [(anchor.id, window, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
            return pd.DataFrame(found, columns=["anchor_id", "window", "id", "score"])

        keys = ["bucket", "part", "turn"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "anchor_id long, window int, id long, score long")
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, anchors: Column, id_column: str, label_column: str, vector_column: str,
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of the rows where ``anchors`` holds.

    A negative scores ``least_percent`` to ``most_percent`` of its positive.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = F.coalesce(F.forall(vector_column, finite) & (F.size(vector_column) > 0), F.lit(False))
    rows = table.where(whole & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        F.transform(vector_column, lambda v: F.floor(v.cast("double") * STEPS)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    rows = rows.withColumn("length", length).where(F.col("length") < LONGEST)
    rows = rows.withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(SPREAD))).cast("int"))
    rows = saved(rows, "vectors")
    width = rows.where("is_anchor").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return table.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    rows = rows.where(F.size("vector") == width["n"])
    index = _Index(rows.drop("is_anchor"))

    asked = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("row")).select("id", "row.*")
    every = asked.withColumn("low", F.array(F.lit(-(2**62)))).withColumn("high", F.array(F.lit(2**62)))
    near = saved(index.search(every, True, positives), "positives").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"
    )
    # A score below 0 has no part between two percentages of itself.
    bounds = near.where(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("p"))
    windows = asked.join(bounds, "id").select(
        "id", "label", "vector", "length",
        F.transform("p", lambda p: F.floor((p["positive_score"] * least_percent + 99) / 100).cast("long")).alias("low"),
        F.transform("p", lambda p: F.floor(p["positive_score"] * most_percent / 100).cast("long")).alias("high"),
    )
    found = index.search(windows, False, negatives).select(
        "anchor_id", (F.col("window") + 1).alias("of"), F.col("rank").alias("place"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return found.join(near.withColumnRenamed("rank", "of"), ["anchor_id", "of"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
