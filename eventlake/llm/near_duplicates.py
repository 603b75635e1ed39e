"""Classes of documents that are copies or near copies of each other.

Two texts are linked when the multisets of their five-word shingles overlap by
at least 0.8 (weighted Jaccard similarity). Weighted MinHash signatures are cut
into bands; texts that agree in a band meet in a bucket. Every bucket first proposes
the links most likely to hold its similar texts together, by their signatures,
and each proposal is verified on the whole texts. Connected texts form a class.

Signatures only estimate similarity, so a proposal can fail where another link
would have held. Buckets whose texts are still in different classes are therefore
gone through once more: the whole shingle sets meet there, all of their
overlaps are computed, and only links that join two classes come out, fewer
than there are texts. What is left apart has no link.

Texts with the same words in the same order are one node from the start, so a
large group of copies costs no more than one text. A large bucket is worked on in
blocks. First, a few of its texts meet every block and tie the blocks together. In the
second pass the texts outside the bucket's largest class meet every block. No
text is left out of a bucket, and no bucket is left out.

Null texts and texts without a word are alone in their class. Rows that repeat a
document fall into one class. A class is named by its lowest ``doc_id``; null
ids come out with the class of their text, or null when they are alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.bagminhash import REGISTERS, Shingler, mix, signatures, similarity
from eventlake.llm.components import components, join_unevenly
from eventlake.plans.session import saved
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

SIMILAR = 0.8
# Registers in a band: two texts of similarity 0.8 miss all 32 bands once in ten million pairs.
BAND = 4
# Signatures estimate similarity with a standard error of 0.035 at 0.8; proposals may be four of them lower.
PROPOSED = SIMILAR - 4 * (SIMILAR * (1 - SIMILAR) / REGISTERS) ** 0.5
# Neighbours proposed at first for each text of a bucket, beside the links that connect the bucket.
NEIGHBOURS = 4
# Texts of a block, the shingles that they may hold together, and the texts that meet every block of a bucket.
BLOCK, BLOCK_SHINGLES, PIVOTS = 1024, 8 << 20, 64


def row_key(doc_id: Column, text: Column) -> Column:
    """A number for a row's document and text, the same wherever the table is read."""
    return F.xxhash64(doc_id, text)


def sign(docs: DataFrame) -> DataFrame:
    """``row, doc_id, node, shingles, signature, bands`` of every document; ``node`` (null: no words) tells equal word sequences."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.iloc[a : a + 256]
                shingles = [shingler.shingles(t) for t in part["text"]]
                found = signatures([np.unique(s, return_counts=True) for s in shingles]).astype(np.uint16)
                keys = [[xxhash.xxh3_64_intdigest(r[k : k + BAND].tobytes(), k) - (1 << 63) for k in range(0, REGISTERS, BAND)] for r in found]
                yield pd.DataFrame(
                    {
                        "row": part["row"],
                        "doc_id": part["doc_id"].astype("Int64"),
                        "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in shingles],
                        "shingles": [len(s) for s in shingles],
                        "signature": [r.tobytes() for r in found],
                        "bands": keys,
                    }
                )

    rows = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(signed, "row long, doc_id long, node binary, shingles long, signature binary, bands array<long>")


def proposals(sig: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a signature matrix whose links can hold similar rows together.

    Each row's nearest neighbours, and the strongest links between the groups
    that these form, until no groups are similar enough: a maximum spanning
    forest, which connects whatever links above any threshold connect.
    """
    n = len(sig)
    if n == 2:
        return (np.array([0]), np.array([1])) if (sig[0] == sig[1]).mean() >= PROPOSED else (np.zeros(0, int), np.zeros(0, int))
    alike = np.empty((n, n), np.float32)
    for a in range(0, n, 64):
        alike[a : a + 64] = (sig[a : a + 64, None] == sig[None]).mean(2, dtype=np.float32)
    np.fill_diagonal(alike, -1)
    k = min(NEIGHBOURS, n - 1)
    near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
    left, right = np.repeat(np.arange(n), k), near.ravel()
    keep = alike[left, right] >= PROPOSED
    pairs = [(left[keep], right[keep])]
    group = np.arange(n)
    while True:
        best = alike.argmax(1)
        strength = alike[np.arange(n), best]
        order = np.lexsort((best, np.arange(n), -strength, group))
        first = order[np.unique(group[order], return_index=True)[1]]
        first = first[strength[first] >= PROPOSED]
        if not len(first):
            break
        pairs.append((first, best[first]))
        for a, b in zip(first.tolist(), best[first].tolist()):
            x, y = group[a], group[b]
            group[group == max(x, y)] = min(x, y)
        alike[group[:, None] == group[None]] = -1
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def new_links(sig: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The proposals of a bucket or block, without those between rows that share an earlier band and so meet there."""
    left, right = proposals(sig)
    earlier = (sig[left, : band * BAND] == sig[right, : band * BAND]).reshape(len(left), band, BAND).all(2).any(1)
    return left[~earlier], right[~earlier]


def joining_links(shingles: list[np.ndarray], group: np.ndarray, least: float = SIMILAR) -> Iterator[tuple[int, int]]:
    """Pairs of sorted shingle lists that overlap by ``least`` or more, as many as join different ``group``s and no more.

    All overlaps are counted at once, a part of the shingles at a time. A
    repeated shingle counts as often as both lists hold it.
    """
    size = np.array([len(s) for s in shingles])
    of = np.repeat(np.arange(len(size)), size)
    items = np.concatenate(shingles)
    first = np.r_[True, (items[1:] != items[:-1]) | (of[1:] != of[:-1])]
    turn = np.arange(len(items)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    _, item, n = np.unique(mix(items + turn.astype(np.uint64)), return_inverse=True, return_counts=True)
    shared = n[item] > 1
    number = np.cumsum(n > 1) - 1
    item, of = number[item[shared]], of[shared]
    order = np.argsort(item, kind="stable")
    item, of = item[order], of[order]
    overlap = np.zeros((len(size), len(size)), np.float32)
    for a in range(0, int(item[-1]) + 1 if len(item) else 0, 4096):
        x, y = np.searchsorted(item, [a, a + 4096])
        held = np.zeros((len(size), 4096), np.float32)
        held[of[x:y], item[x:y] - a] = 1
        overlap += held @ held.T
    linked = overlap >= least * (size[:, None] + size[None] - overlap)
    group = group.copy()
    for i in range(len(size)):
        others = np.flatnonzero(linked[i] & (group != group[i]))
        for j in others[np.unique(group[others], return_index=True)[1]].tolist():
            yield i, j
            group[group == group[j]] = group[i]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``; one is held at a time."""
    held: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        marks = batch[keys].to_numpy()
        starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1)]
        for a, b in zip(starts, starts[1:]):
            yield batch.iloc[a:b]
        held = batch.iloc[starts[-1] :]
    if held is not None:
        yield held


def _tables(links: Iterator[tuple[bytes, bytes]]) -> Iterator[pd.DataFrame]:
    """Links as tables of ``a, b``, the lower node first, without most of the repeats."""
    table = lambda found: pd.DataFrame(sorted(found), columns=["a", "b"])
    held: set[tuple[bytes, bytes]] = set()
    for a, b in links:
        held.add((a, b) if a < b else (b, a))
        if len(held) >= 50_000:
            yield table(held)
            held.clear()
    yield table(held)


def buckets(nodes: DataFrame) -> DataFrame:
    """``key, node, band, count, held`` of all ``nodes`` that share a band with another.

    ``count`` is the number of texts in the bucket and ``held`` that of their shingles.
    """
    keyed = nodes.select("node", "shingles", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("count"), F.sum("shingles").alias("held")).where(F.col("count") > 1)
    return saved(keyed.drop("shingles").join(shared, "key"), "buckets")


def _blocks(count: Column, held: Column) -> Column:
    return F.greatest(F.ceil(count / BLOCK), F.ceil(held / BLOCK_SHINGLES)).cast("int")


def _all(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def proposed_links(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct links ``a, b`` that the buckets ``met`` propose by the signatures of their ``nodes``."""

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, bytes]]:
        for group in _groups(batches, ["key", "block"]):
            if len(group) > 1:
                ids = group["node"].to_numpy()
                sig = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(len(group), -1)
                left, right = new_links(sig, int(group["band"].iloc[0]))
                yield from zip(ids[left], ids[right])

    placed = met.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", "key"), F.col("count")) < PIVOTS)
    placed = placed.select("key", "band", "node", F.explode(F.when(pivot, _all("blocks")).otherwise(own)).alias("block"))
    rows = placed.join(nodes.select("node", "signature"), "node").repartition("key", "block").sortWithinPartitions("key", "block", "node")
    return rows.mapInPandas(lambda batches: _tables(propose(batches)), "a binary, b binary").distinct()


def left_links(met: DataFrame, roots: DataFrame, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that hold and join classes (``node, root``) which still share a bucket.

    ``texts_of`` gives ``node, text`` of a table of nodes. Buckets so small that
    all of their pairs have been proposed are done.
    """

    @F.pandas_udf("binary")
    def sorted_shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler()
        for texts in batches:
            yield pd.Series([np.sort(shingler.shingles(t)).tobytes() for t in texts])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, bytes]]:
        for group in _groups(batches, ["key", "block", "turn"]):
            ids = group["node"].to_numpy()
            _, classes = np.unique(group["root"].to_numpy(), return_inverse=True)
            if classes.any():
                found = joining_links([np.frombuffer(s, np.uint64) for s in group["sorted"]], classes)
                yield from ((ids[i], ids[j]) for i, j in found)

    placed = met.where(F.col("count") > NEIGHBOURS + 1).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("strays")).where(F.col("strays") > 0)
    placed = placed.join(mixed, "key").withColumn("blocks", _blocks(F.col("count"), F.col("held"))).withColumn(
        "turns", F.ceil(F.col("blocks") * F.col("strays") / F.col("count")).cast("int")
    )
    # Every text has a block, and every text outside the largest class a turn as well, in which it meets all blocks.
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    member = F.transform(_all("turns"), lambda t: F.struct(own("blocks").alias("block"), t.alias("turn")))
    stray = F.transform(_all("blocks"), lambda b: F.struct(b.alias("block"), own("turns").alias("turn")))
    places = F.when(F.col("root") == F.col("main"), member).otherwise(F.array_distinct(F.concat(member, stray)))
    placed = saved(placed.select("key", "node", "root", F.explode(places).alias("place")), "mixed-buckets")
    sets = saved(texts_of(placed.select("node").distinct()).select("node", sorted_shingles("text").alias("sorted")), "shingle-sets")
    rows = placed.select("key", "node", "root", "place.*").join(sets, "node").repartition("key", "block", "turn")
    rows = rows.sortWithinPartitions("key", "block", "turn", "node")
    return rows.mapInPandas(lambda batches: _tables(join(batches)), "a binary, b binary").distinct()


def verified_links(links: DataFrame, texts: DataFrame, least: float = SIMILAR) -> DataFrame:
    """The links whose texts (``node, text``) overlap by ``least`` or more, with their ``similarity``."""

    @F.pandas_udf("double")
    def overlap(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingler, last, bag = Shingler(), None, None
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                if a != last:  # links of one text mostly follow each other
                    last, bag = a, shingler.bag(a)
                out.append(similarity(bag, shingler.bag(b)))
            yield pd.Series(out, dtype=float)

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    pairs = links.join(right, "b").join(left, "a")
    return pairs.select("a", "b", overlap("text_a", "text_b").alias("similarity")).where(F.col("similarity") >= least)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``row, doc_id, class_id, class_size, first``.

    ``first`` marks the documents of the class's lowest id; ``row`` is ``row_key`` of the document.
    """
    signed = saved(sign(docs), "signatures")
    # One row stands for each distinct word sequence.
    stands = signed.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("row").alias("row"))
    nodes = saved(signed.join(stands, ["node", "row"], "left_semi").select("node", "row", "shingles", "signature", "bands").dropDuplicates(["node"]), "nodes")
    met = buckets(nodes)

    def texts_of(asked: DataFrame) -> DataFrame:
        rows = asked.join(nodes.select("node", "row"), "node")
        return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "text").join(rows, "row").select("node", "text").dropDuplicates(["node"])

    links = saved(proposed_links(met, nodes), "proposed-links")
    texts = saved(texts_of(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()), "candidate-texts")
    held = saved(verified_links(links, texts).select("a", "b"), "verified-links")
    roots = components(held)
    more = saved(left_links(met, roots, texts_of), "left-links")
    if not more.isEmpty():
        roots = components(held.unionByName(more))

    # A text or class with very many rows is joined without gathering them in one task.
    copies = signed.where(F.col("node").isNotNull()).groupBy("node").agg(F.count("*").alias("size"))
    rows = join_unevenly(signed.select("row", "doc_id", "node"), copies.join(roots, "node", "left"), "node")
    rows = saved(rows.select("row", "doc_id", F.coalesce("root", "node").alias("root")), "document-classes")
    classes = rows.where(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("size"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first")
    )
    return join_unevenly(rows, classes, "root").select(
        "row",
        "doc_id",
        F.coalesce("lowest", "doc_id").alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("row") == F.col("first"), F.lit(True)).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their near copies: of each class the one with the lowest ``doc_id`` stays.

    All columns are kept. Of repeated rows one stays.
    """
    classes = near_duplicate_classes(docs)
    repeated = classes.where("first").groupBy("row").count().where(F.col("count") > 1).select("row", F.lit(True).alias("again"))
    gone = classes.where(~F.col("first")).select("row").distinct().withColumn("again", F.lit(False))
    marks = saved(gone.unionByName(repeated), "dropped-rows")
    # The document stays whole in a column of its own, so that no name of its columns matters.
    marked = docs.select(row_key(docs["doc_id"], docs["text"]).alias("row"), F.struct("*").alias("doc")).join(marks, "row", "left")
    kept = marked.where(F.col("again").isNull()).unionByName(marked.where("again").dropDuplicates(["row"]))
    return kept.select(*[F.col(f"doc.`{c}`") for c in docs.columns])
