"""Nearest neighbours of vectors, found through an index of balanced posting lists.

Centroids are fitted on a bounded sample by halving it again and again, so that
lists come out about equally long. Every vector is put into the list of its
nearest centroid, and into other lists whose centroids are hardly farther, so
that vectors on a boundary are found from both sides. A query looks through the
lists whose centroids are at most ``reach`` times as far as the nearest one:
few where vectors form clusters, many where they don't, but ``LEAST`` at any rate, as a query that
lies on a centroid would see no other. Its nearest lists come
first; the others then only report vectors nearer than the best found there. A
query that still lacks neighbours looks through ever more lists until it has them.
Centroids are searched through a graph of their own neighbours, which every task
holds in memory.

Equal vectors share one place in the index, which keeps the lowest ids among
them: no more can be among a query's nearest. Distances are Euclidean, in double
precision, on the original vectors; ties go to the lower id. Vectors that are
null, zero, of another length than the first queries', or hold null or
non-finite numbers take no part, nor do null ids. An empty table gives no rows.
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

# Rows that centroids are fitted on, and the largest number of centroids: the graph stays within some MB.
SAMPLE, CENTROIDS = 20_000, 4096
LIST_SIZE = 128
NEIGHBOURS = 24
# A vector is also listed with centroids at most this much farther than its nearest, up to so many in all.
COPY_WITHIN, COPIES = 1.1, 4
# With 4096 lists of 128 vectors that form loose clusters, lists within this ratio hold 0.96 of the nearest ten. Random
# vectors, which have no clusters, need a larger one: it holds 0.95 of them with 400 lists, but 0.63 with 4096.
REACH = 1.12
# Lists that every query looks through, and those of them that are searched first.
LEAST, FIRST = 8, 2
BLOCK = 4096


def balanced_centroids(x: np.ndarray, lists: int) -> np.ndarray:
    """Means of equal parts of the sample: each part is halved along its widest direction."""
    parts = [x]
    while len(parts) < lists and max(map(len, parts)) > 1:
        parts.sort(key=len)
        part = parts.pop()
        centred = part - part.mean(0)
        direction = centred[np.abs(centred).sum(1).argmax()]
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= max(np.linalg.norm(direction), 1e-30)
        order = np.argsort(centred @ direction, kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.stack([p.mean(0) for p in parts])


class CentroidGraph:
    """Centroids linked to their nearest ones; a search walks the links instead of trying all centroids."""

    def __init__(self, centroids: np.ndarray, degree: int = NEIGHBOURS):
        self.centroids = centroids
        n = len(centroids)
        squares = (centroids**2).sum(1)
        links: list[set[int]] = [set() for _ in range(n)]
        for a in range(0, n, 512):
            far = squares[None] - 2 * centroids[a : a + 512] @ centroids.T
            near = np.argsort(far, axis=1, kind="stable")[:, : degree + 1]
            for i, row in enumerate(near.tolist(), a):
                links[i].update(row)
        # A ring through all centroids keeps the graph in one piece; links lead both ways.
        for i in range(n):
            links[i].add((i + 1) % n)
            for j in list(links[i]):
                links[j].add(i)
        self.links = [np.array(sorted(s - {i})) for i, s in enumerate(links)]
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 16)).astype(int))

    def search(self, x: np.ndarray, within: float, lists: int = 1) -> np.ndarray:
        """Centroids at most ``within`` times as far from ``x`` as the nearest, ``lists`` at least, nearest first."""
        least = max(8, lists)
        distance = np.full(len(self.centroids), np.inf)
        opened = np.zeros(len(self.centroids), bool)
        front = self.entries
        while len(front):
            distance[front] = np.sqrt(((self.centroids[front] - x) ** 2).sum(1))
            known = np.flatnonzero(np.isfinite(distance))
            bound = max(distance.min() * within, np.partition(distance[known], min(least, len(known)) - 1)[min(least, len(known)) - 1])
            wide = known[(distance[known] <= bound) & ~opened[known]]
            opened[wide] = True
            front = np.unique(np.concatenate([self.links[i] for i in wide])) if len(wide) else wide
            front = front[~np.isfinite(distance[front])] if len(front) else front
            if not len(front) and len(wide):
                continue_from = np.flatnonzero((distance <= bound) & ~opened)
                front = continue_from
        order = np.argsort(distance, kind="stable")
        return order[: max(int((distance <= distance.min() * within).sum()), min(lists, len(order)))]


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, all components finite."""
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def fit_centroids(vectors: DataFrame) -> np.ndarray:
    """Centroids for ``vectors`` (``vector``), from at most ``SAMPLE`` rows chosen by hash."""
    count = vectors.count()
    lists = min(CENTROIDS, -(-count // LIST_SIZE))
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toPandas()
    return balanced_centroids(_matrix(sample["vector"]), lists)


def nearest(table: DataFrame, queries: Column, id_column: str, vector_column: str, k: int = 10, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, id, distance``.

    ``queries`` tells which rows of the table are queries.
    """
    rows = table.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda v: v.cast("double")).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
    )
    first = rows.where("is_query").select(F.size("vector").alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, id long, distance double"
    if first is None:
        return table.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == first["n"])
    # One more id than asked for, as a query may be among them.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    lowest = rows.select("vector", "id").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = saved(lowest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    centroids = fit_centroids(distinct.select("vector"))

    def listed(within: float, most: int | None, lists: int = 1):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            graph = CentroidGraph(centroids)
            for batch in batches:
                found = [graph.search(v, within, lists)[:most].tolist() for v in _matrix(batch["vector"])] if len(batch) else []
                yield batch.assign(list=found)

        return assign

    postings = distinct.mapInPandas(listed(COPY_WITHIN, COPIES), "vector array<double>, ids array<long>, list array<int>")
    postings = saved(postings.select("vector", "ids", F.explode("list").alias("list")), "posting-lists")
    queries = saved(rows.where("is_query").select("id", "vector").distinct(), "queries")

    def lists_of(some: DataFrame, lists: int) -> DataFrame:
        found = some.mapInPandas(listed(reach, None, lists), "id long, vector array<double>, list array<int>")
        return saved(found.select("id", "vector", F.posexplode("list").alias("place", "list")), "query-lists")

    best = Window.partitionBy("query_id").orderBy("distance", "id")
    nearest_of = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asked = lists_of(queries, LEAST)
    first = _search(postings, asked.where(F.col("place") < FIRST).withColumn("bound", F.lit(float("inf"))), k)
    first = saved(nearest_of(first), "first-neighbours")
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("distance").alias("bound"))
    rest = asked.where(F.col("place") >= FIRST).join(bounds, "id", "left").fillna(float("inf"), ["bound"])
    found = saved(nearest_of(first.drop("rank").unionByName(_search(postings, rest, k)).distinct()), "neighbours")

    # Few vectors can lie around a query: then it looks through 8 times as many lists, in the end through all.
    wanted = min(k, rows.select("id").distinct().limit(k + 1).count() - 1)
    lists = LEAST
    while lists < len(centroids):
        enough = found.groupBy("query_id").count().where(F.col("count") >= wanted)
        short = saved(queries.join(enough, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
        if short.isEmpty():
            break
        lists *= 8
        more = _search(postings, lists_of(short, lists).withColumn("bound", F.lit(float("inf"))), k)
        found = saved(nearest_of(found.drop("rank").unionByName(more).distinct()), "neighbours")
    return found.select("query_id", "rank", "id", "distance")


def _search(postings: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The nearest ids of each query's lists that are no farther than its ``bound``: ``query_id, id, distance``.

    Of a list, ``k + 1`` vectors are reported at most, and those at the same distance as the last.
    """
    # Long lists and lists with many queries are cut into blocks; each block of one side meets all of the other.
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("turns")), "list"
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = postings.join(blocks, "list").select("list", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"), every("turns").alias("turn"), "vector", "ids")
    right = asked.join(blocks, "list").select("list", every("parts").alias("part"), F.pmod(F.xxhash64("id"), "turns").cast("int").alias("turn"), "id", "vector", "bound")

    def search(posted: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(posted) and len(asking):
            x = _matrix(posted["vector"])
            ids = posted["ids"].to_numpy()
            for query, v, bound in zip(asking["id"], _matrix(asking["vector"]), asking["bound"]):
                far = np.sqrt(((x - v) ** 2).sum(1))
                n = min(k + 1, len(far))
                for i in np.flatnonzero(far <= min(bound, np.partition(far, n - 1)[n - 1])).tolist():
                    found += [(query, other, far[i]) for other in ids[i].tolist() if other != query]
        return pd.DataFrame(found, columns=["query_id", "id", "distance"])

    keys = ["list", "part", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, id long, distance double")
    return found.distinct()
