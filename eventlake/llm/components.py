"""Connected components of a graph whose links are rows of a table, and joins of rows with their uneven groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.plans.session import saved


def _lowest(links: DataFrame) -> DataFrame:
    """For every node that has a link, the lowest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the lowest node of its component.

    Each pass hangs all neighbours of a node under the lowest of them, first
    those above the node, then those below it, until every node hangs under its
    root. Passes grow with the logarithm of a component's size, and the links never
    become more. Loops (``a = b``) and repeated links are fine.
    """
    links = saved(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(_lowest(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.where(F.col("a") != F.col("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = saved(down.select("l.*").where(F.col("a") != F.col("b")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


# A group with more than this share of all rows is a large one, so there are fewer than a thousand of them.
LARGE = 0.001


def join_unevenly(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row for each ``key``, with its ``size`` in rows).

    The few large groups are broadcast, so that their rows stay where they are;
    rows without a key aren't joined at all.
    """
    groups = saved(groups, "groups")
    large = F.col("size") > (groups.agg(F.sum("size")).first()[0] or 0) * LARGE
    few = F.broadcast(groups.where(large))
    keyed = rows.where(F.col(key).isNotNull())
    found = keyed.join(few, key).unionByName(keyed.join(few, key, "left_anti").join(groups.where(~large), key, "left"))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
