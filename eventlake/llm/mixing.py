"""Mix documents of several sources so that each source gives its target share of words.

A source's target divided by its size says how many copies of its documents
the mix needs on average. The whole part is certain: every document is taken
that many times. The rest is an unequal-probability sample by Pareto order
sampling: each document draws a random number, its odds are divided by the
odds of its wanted inclusion probability, and the documents with the lowest
ranks are taken as long as the source's target holds them. Small documents in
order of rank, then the one whose size is nearest to what is left, fill the rest. Draws come from a hash, so reruns agree and a row's fate can be told
from its own values and one small row for its source.

Null text has no words. Null is a source of its own. Rows that agree in
``doc_id``, ``source`` and text share one draw and are taken or left together.
A source without words has the target 0. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.plans.session import saved

# Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Ranks are first summed in this many steps per source, then one by one within a single step.
RANK_STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in order, null last, get the ``weights`` in turn and share the sum
    of all sizes by them. No target is above ``most`` times its source's size;
    what is cut there goes to the other sources by weight. ``sizes`` has
    ``source`` and ``size``; the windows here hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. With the first i at their limits, the others
    # get `level` for each unit of weight; the first level that its own source can take is the final one.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_limit = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("level", (F.sum("source_size").over(whole) - at_limit) / left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.first(fits, ignorenulls=True).over(whole)).select(
        "source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")
    )


def _draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number above 0 and below 1 that depends on the row and the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + F.lit(0.5)) / F.lit(2.0**52)


def _copies(expected: Column, draw: Column) -> tuple[Column, Column]:
    """Certain copies, and the rank of the document for one more (null: none is wanted)."""
    certain = F.floor(expected)
    chance = expected - certain
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return certain, F.when(chance > 0, odds / (1 + odds))


def _held(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the highest rank up to which all sizes fit into ``wanted``, and what is left: ``of, cutoff, gap``."""
    ranked = ranked.withColumn("step", F.floor(F.col("rank") * RANK_STEPS))
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("size"), F.max("rank").alias("top"))
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        "source",
        "step",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.coalesce(F.max("top").over(before), F.lit(-1.0)).alias("top_before"),
    )
    steps = steps.join(wanted, F.col("source").eqNullSafe(F.col("of")))
    last = steps.where(F.col("before") <= F.col("wanted")).groupBy("of", "wanted").agg(
        F.max(F.struct("step", "before", "top_before")).alias("last")
    ).select("of", "wanted", "last.*")
    inside = ranked.join(last, F.col("source").eqNullSafe(F.col("of")) & (ranked["step"] == last["step"])).select(
        "of",
        "wanted",
        "rank",
        (F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))).alias("sum"),
    )
    choices = inside.unionByName(last.select("of", "wanted", F.col("top_before").alias("rank"), F.col("before").alias("sum")))
    return choices.where(F.col("sum") <= F.col("wanted")).groupBy("of").agg(
        F.max("rank").alias("cutoff"), F.min(F.col("wanted") - F.col("sum")).alias("gap")
    )


def _cutoffs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Which ranks each source takes: ``of, cutoff, small, small_cutoff, filler`` (see ``_taken``)."""
    certain = rows.groupBy("source").agg(F.sum(F.col("certain") * F.col("size")).alias("certain_size"))
    wanted = plan.withColumnRenamed("source", "of").join(certain, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", F.greatest(F.col("target") - F.col("certain_size"), F.lit(0.0)).alias("wanted")
    )
    ranked = rows.where(F.col("rank").isNotNull()).select("source", "size", "rank")
    first = saved(_held(ranked, wanted), "mixing-first").withColumn("small", F.col("gap") / 4)
    rest = ranked.join(first, F.col("source").eqNullSafe(F.col("of")) & (F.col("rank") > F.col("cutoff")))
    second = _held(
        rest.where(F.col("size") <= F.col("small")).select("source", "size", "rank"),
        first.select("of", F.col("gap").alias("wanted")),
    ).select(F.col("of").alias("for"), F.col("cutoff").alias("small_cutoff"), F.col("gap").alias("left"))
    both = saved(first.join(second, F.col("of").eqNullSafe(F.col("for")), "left").drop("for"), "mixing-second")
    left = F.coalesce("left", "gap")
    rest = ranked.join(both, F.col("source").eqNullSafe(F.col("of")) & ~_ranked_in())
    off = F.abs(F.col("size") - left)
    filler = rest.where(off < left).groupBy(F.col("of").alias("for")).agg(F.min(F.struct(off, "rank"))["rank"].alias("filler"))
    return both.join(filler, F.col("of").eqNullSafe(F.col("for")), "left").drop("for", "gap", "left")


def _ranked_in() -> Column:
    """Whether a document's rank is among those taken in order, all sizes first and then small ones."""
    small = (F.col("size") <= F.col("small")) & (F.col("rank") <= F.col("small_cutoff"))
    return F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False)) | F.coalesce(small, F.lit(False))


def sampling_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, preference: str | None = None, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """The slim table of all documents with the copies taken, and the row per source that decides them.

    The first has ``doc_id, source, size, copies, source_size, target``; the
    second ``source, source_size, target, preferred`` and the ranks taken. ``preference``
    names a positive column: within a source, a document's expected copies are
    in proportion to it (null: 0), up to ``most``.
    """
    liked = F.lit(1.0) if preference is None else F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0))
    slim = saved(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            _draw(F.col("doc_id"), F.col("text"), seed).alias("draw"), liked.alias("liked"),
        ),
        "mixing-sizes",
    )
    preferred = slim.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("liked") * F.col("size")).alias("preferred"))
    targets = source_targets(slim, weights, most)
    targets = saved(targets.join(preferred, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mixing-targets")
    rows = slim.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    certain, rank = _copies(_expected(most), F.col("draw"))
    rows = rows.withColumn("certain", certain).withColumn("rank", rank)
    cutoffs = _cutoffs(rows, targets.select("source", "target"))
    plan = saved(targets.join(cutoffs, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing-plan")
    rows = rows.join(plan.drop("source_size", "target", "preferred").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = rows.select("doc_id", "source", "size", _taken().alias("copies"), "source_size", "target")
    return taken, plan


def _expected(most: float) -> Column:
    """Expected copies of a document, from its preference and its source's row."""
    share = F.when(F.col("preferred") > 0, F.col("target") * F.col("liked") / F.col("preferred"))
    return F.least(F.coalesce(share, F.lit(0.0)), F.lit(float(most)))


def _taken() -> Column:
    more = _ranked_in() | F.coalesce(F.col("rank") == F.col("filler"), F.lit(False))
    return (F.col("certain") + more.cast("int")).cast("int")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, preference: str | None = None, seed: int = 17
) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as it is taken.

    ``docs`` has ``doc_id, source, text`` and any other columns. Texts are not
    shuffled: each row is judged where it is read, by its source's small row.
    """
    _, plan = sampling_plan(docs, weights, most, preference, seed)
    liked = F.lit(1.0) if preference is None else F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0))
    keep = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept")
    rows = docs.select(keep, F.col("source").alias("at"), word_count(F.col("text")).alias("size"), _draw(F.col("doc_id"), F.col("text"), seed).alias("draw"), liked.alias("liked"))
    rows = rows.join(plan.withColumnRenamed("source", "of"), F.col("at").eqNullSafe(F.col("of")))
    certain, rank = _copies(_expected(most), F.col("draw"))
    rows = rows.withColumn("certain", certain).withColumn("rank", rank).withColumn("copies", _taken())
    repeated = rows.where(F.col("copies") > 0).select("kept", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("kept.*")
