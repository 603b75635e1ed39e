"""Audit how the filters of a cleaning pipeline interact: what each removes, in every order, and its fair share.

Whether a row fails a filter doesn't depend on the other filters, so the rows of a
part of the corpus are counted by the set of filters that they fail. From these
counts follows how many rows any coalition of filters removes together. Each
filter's Shapley value is read off the game's potential: the potential of all
filters minus the potential without it. The potential of a coalition
is computed from the smaller coalitions, so no order has to be played through.
The steps of an order are differences between the coalitions that it passes.

A null condition counts as passed, a null part as the empty string. Repeated rows count
one by one. An empty table has no parts, and so no result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

SPACE = r"[\x20\x09-\x0D]+"


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of every coalition, times the factorial of its size, so that it stays whole.

    ``removed[..., s]`` is what coalition ``s`` (a bit for each filter) removes. A
    coalition's potential is the mean of its members' potentials without them,
    plus what it removes divided by its size.
    """
    out = np.zeros_like(removed)
    for s in range(1, removed.shape[-1]):
        members = [1 << i for i in range(s.bit_length()) if s >> i & 1]
        out[..., s] = factorial(len(members) - 1) * removed[..., s] + sum(out[..., s ^ m] for m in members)
    return out


def audit(rows: DataFrame, filters: Mapping[str, Column], part: Column, losses: Mapping[str, Column]) -> DataFrame:
    """One row for each part, order of the ``filters`` and step of the order.

    ``filters`` maps one-letter names to failure conditions. Columns: ``part,
    filter_order, step, kept, removed, redundant, unique_fails``, one for each of
    the ``losses`` (rows removed in the step for which its condition holds), and
    ``shapley``: the filter's removals summed over all orders.
    """
    names, lost = list(filters), list(losses)
    everyone = (1 << len(names)) - 1
    orders = ["".join(o) for o in permutations(names)]
    steps = []  # filter, coalition before the step, order, step
    for order in orders:
        before = 0
        for k, name in enumerate(order, 1):
            steps.append((names.index(name), before, order, k))
            before |= 1 << names.index(name)
    which, before = np.array([s[0] for s in steps]), np.array([s[1] for s in steps])
    own = 1 << which

    fails = sum((F.when(F.coalesce(c, F.lit(False)), 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    marked = rows.select(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"), *[F.coalesce(c, F.lit(False)).alias(f"lost{i}") for i, c in enumerate(losses.values())])
    counts = marked.groupBy("part", "fails").agg(F.count("*").alias("n"), *[F.count_if(F.col(f"lost{i}")).alias(f"n{i}") for i in range(len(lost))])
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *[f"n{i}" for i in range(len(lost))])).alias("cells"))

    def played(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coalitions = np.arange(everyone + 1)
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"]):
                cells = np.array([list(c.values()) if isinstance(c, dict) else list(c) for c in cells], np.int64)
                # removed[i, s]: rows (0), or rows of a loss, that fail any filter of coalition s.
                removed = cells[:, 1:].T @ ((cells[:, :1] & coalitions) != 0)
                potential = potentials(removed[0])
                shares = np.array([potential[everyone] - len(names) * potential[everyone ^ (1 << i)] for i in range(len(names))])
                step = removed[:, before | own] - removed[:, before]
                out = {
                    "part": name,
                    "filter_order": [s[2] for s in steps],
                    "step": [s[3] for s in steps],
                    "kept": cells[:, 1].sum() - removed[0, before | own],
                    "removed": step[0],
                    "redundant": removed[0, own] - step[0],
                    "unique_fails": removed[0, everyone] - removed[0, everyone ^ own],
                }
                yield pd.DataFrame(out | {f"lost{i}": step[i + 1] for i in range(len(lost))} | {"shapley": shares[which]})

    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"
    schema += "".join(f", lost{i} long" for i in range(len(lost))) + ", shapley long"
    return per_part.mapInPandas(played, schema).withColumnsRenamed({f"lost{i}": n for i, n in enumerate(lost)})


def text_failures(docs: DataFrame, part: Column) -> DataFrame:
    """``doc_id, part`` of every document (``doc_id, text``), and whether it fails each of five filters.

    A: under 200 words. B: less than half of the words are distinct. C: over 2 % capital letters.
    D: a character of ``#$%&*|``. E: a document with a smaller id has the same text. A null text is
    empty. Rows without an id don't fail E, nor do rows that repeat the smallest id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    measured = docs.select("doc_id", part.alias("part"), text.alias("text")).select(
        "doc_id",
        "part",
        F.sha2("text", 256).alias("same"),
        words.alias("words"),
        F.length("text").alias("characters"),
        F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")).alias("others"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    ).select(
        "doc_id",
        "part",
        "same",
        (F.size("words") < 200).alias("A"),
        (F.size(F.array_distinct("words")) * 100 < F.size("words") * 50).alias("B"),
        ((F.col("characters") - F.col("others")) * 100 > F.col("characters") * 2).alias("C"),
        "D",
    )
    # The smallest id of a text comes from partial aggregates and is joined back on text and id: copies never meet in one task.
    firsts = measured.where(F.col("doc_id").isNotNull()).groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return measured.join(firsts, ["same", "doc_id"], "left").select("doc_id", "part", "A", "B", "C", "D", copy.alias("E"))
