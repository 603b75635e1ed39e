"""Segmenting captured events as they stream in, with per-log state across micro-batches and restarts.

For each log a state is kept: the open segment, the bytes it holds, the time
anchor, the highest ``seq`` taken, whether the log is closed, and the ``seq``
ranges already taken (few: one more per gap). In each micro-batch a log's new
rows are taken by ``seq``; rows already taken are ignored, rows at or below the
highest ``seq`` taken are late and go to a side table, a new log first gets its
start event rebuilt from the run's identity, and nothing is taken after the
first application end. Segment numbers continue from the state with the same
rule as the batch pass.

The pass over a log sees a few numbers per event. Its findings are joined back
to the events, so payloads stay out of Python and a log may be of any length.

States, findings and output of a micro-batch are written to folders named by its
batch id, and it starts from the states of earlier ones. So a batch that is run
again after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import capture
from eventlake.operators.capture import APPLICATION_END, APPLICATION_START, DROPPED_KINDS, key_equal
from eventlake.operators.segments import advance
from eventlake.schemas import LOG_KEY
from eventlake.sources import versions
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

OUTPUT_SCHEMA = (
    "run_id string, app_id string, attempt_id string, seq long, segment int, payload string, "
    "arrival_ts timestamp, event_type string, run_dir string, kind string"
)
ROW, LATE = "row", "late"
# What the pass over a log finds: a segment for each row that is taken, the late rows, and the log's new state.
START, STATE = "start", "state"
FOUND_SCHEMA = "run_id string, app_id string, attempt_id string, seq long, segment int, kind string, state string"
STATE_SCHEMA = "run_id string, app_id string, attempt_id string, state string"
# Open segment, its bytes, time anchor, highest seq, closed, started, ranges taken.
NEW_LOG = (1, 0, None, -1, False, False, [])


def taken_mask(ranges: list[list[int]], seq: np.ndarray) -> np.ndarray:
    """Which of ``seq`` lie in one of the ascending, disjoint ranges."""
    if not ranges:
        return np.zeros(len(seq), dtype=bool)
    low, high = np.array(ranges, dtype=np.int64).T
    at = np.searchsorted(low, seq, side="right") - 1
    return (at >= 0) & (seq <= high[at])


def add_ranges(ranges: list[list[int]], seqs: np.ndarray) -> list[list[int]]:
    new = np.unique(seqs)
    gaps = np.flatnonzero(np.diff(new) > 1)
    runs = zip(new[np.r_[0, gaps + 1]].tolist(), new[np.r_[gaps, len(new) - 1]].tolist()) if len(new) else []
    merged: list[list[int]] = []
    for lo, hi in sorted([*map(tuple, ranges), *runs]):
        if merged and lo <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return merged


def _segment_log(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    before = pdf.loc[pdf["part"] == STATE, "state"]
    segment, held, anchor, last_seq, closed, started, ranges = json.loads(before.iloc[0]) if len(before) else NEW_LOG
    start = pdf[pdf["part"] == START]
    events = pdf[pdf["part"] == ROW].sort_values("seq")
    seq, written = events["seq"].to_numpy(), events["written"].to_numpy(dtype=bool)
    repeat = taken_mask(ranges, seq)
    late = ~repeat & (seq <= last_seq)
    found = [pd.DataFrame({"seq": seq[late & written], "segment": 0, "kind": LATE, "state": ""})]

    # A kind that is never written still takes its seq, so that a later copy of another kind is a repeat.
    new_seq = seq[~repeat & ~late]
    fresh = events[~repeat & ~late & written]
    if not started and len(start) and (start["opened"].iloc[0] or len(fresh)):
        fresh = pd.concat([start, fresh])
        new_seq = np.append(new_seq, 0)
        started = True
    if not closed and len(new_seq):
        ends = np.flatnonzero(fresh["ends"])
        if ends.size:
            fresh = fresh.iloc[: ends[0] + 1]
            closed = True
        if len(fresh):
            arrival, has, cps, ub = (fresh[c].to_numpy() for c in ("arrival_us", "has_arrival", "cps", "ub"))
            limits = int(fresh["max_bytes"].iloc[0]), int(fresh["interval_ms"].iloc[0])
            segs, segment, held, anchor = advance(arrival, has.astype(bool), cps, ub, *limits, segment, held, anchor)
            found.append(pd.DataFrame({"seq": fresh["seq"].to_numpy(), "segment": segs, "kind": fresh["part"].to_numpy(), "state": ""}))
        anchor = None if anchor is None else int(anchor)
        state = (int(segment), int(held), anchor, max(last_seq, int(new_seq.max())), closed, started, add_ranges(ranges, new_seq))
        found.append(pd.DataFrame({"seq": [0], "segment": 0, "kind": STATE, "state": json.dumps(state)}))
    return pd.concat([f for f in found if len(f)] or found).assign(**dict(zip(LOG_KEY, key)))[[c.split()[0] for c in FOUND_SCHEMA.split(", ")]]


def run_limits(app_runs: DataFrame, policy: DataFrame) -> DataFrame:
    """Per active run: its limits, its rebuilt start event and the log that event belongs to."""
    starts = capture.start_events(app_runs).select(
        "run_id",
        F.struct(
            F.col("app_id").alias("app_id"),
            F.col("attempt_id").alias("attempt_id"),
            F.col("payload").alias("payload"),
            F.unix_micros("arrival_ts").alias("us"),
        ).alias("start"),
    )
    run_dir = F.col("run_dir") if "run_dir" in policy.columns else F.lit(None).cast("string")
    active = policy.where(F.col("is_active")).select(
        "run_id", F.col("max_file_bytes").alias("max_bytes"), "interval_ms", run_dir.alias("run_dir")
    )
    return active.join(starts, "run_id", "left")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def segment_batch(events: DataFrame, app_runs: DataFrame, policy: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The segmented rows (``kind`` 'row') and late rows (``kind`` 'late') of a micro-batch's events of active runs.

    Rows carry the ``run_dir`` of their run's policy, if it has one. A run has one start event, in the log its identity names;
    events of the run's other logs open that log too. The states of all logs are kept under ``out_dir``.
    """
    spark = events.sparkSession
    limits = _written(run_limits(app_runs, policy), versions.version_path(os.path.join(out_dir, "limits"), batch_id))
    good = capture.split_bad_events(events)[0].join(limits, "run_id", "left_semi")
    taken = _written(capture.dedupe_events(good).drop("copies"), versions.version_path(os.path.join(out_dir, "taken"), batch_id))
    states = os.path.join(out_dir, "states")
    before = versions.latest(spark, states, batch_id)
    old = spark.createDataFrame([], STATE_SCHEMA) if before is None else spark.read.schema(STATE_SCHEMA).parquet(before)

    def sent(part: str, **columns):
        """A row for the pass over its log; what a part lacks is empty, not null, so that whole numbers stay whole."""
        empty = {"seq": F.lit(0).cast("long"), "arrival_us": F.lit(None).cast("long"), "payload": F.lit("")}
        empty |= {"written": F.lit(True), "ends": F.lit(False), "opened": F.lit(False)}
        empty |= {"max_bytes": F.lit(0).cast("long"), "interval_ms": F.lit(0).cast("long"), "state": F.lit(None).cast("string")}
        c = empty | columns
        text, arrival = F.coalesce(c.pop("payload"), F.lit("")), c.pop("arrival_us")
        c |= {"arrival_us": F.coalesce(arrival, F.lit(0)), "has_arrival": arrival.isNotNull(), "cps": F.length(text).cast("long"), "ub": F.octet_length(text).cast("long")}
        return [F.lit(part).alias("part"), *[c[name].alias(name) for name in sorted(c)]]

    start = F.col("start")
    own = start["app_id"].eqNullSafe(F.col("app_id")) & start["attempt_id"].eqNullSafe(F.col("attempt_id"))
    written = F.coalesce(~F.col("event_type").isin(*DROPPED_KINDS), F.lit(True))
    bounds = {"max_bytes": F.col("max_bytes").cast("long"), "interval_ms": F.col("interval_ms").cast("long")}
    limited = taken.join(limits, "run_id")
    rows = limited.select(*LOG_KEY, *sent(
        ROW, seq=F.col("seq"), arrival_us=F.unix_micros("arrival_ts"), payload=F.col("payload"), written=written,
        ends=F.coalesce(F.col("event_type") == APPLICATION_END, F.lit(False)), **bounds,
    ))
    runs = limited.where(start.isNotNull()).groupBy("run_id").agg(F.max(~own & written).alias("opened"))
    starts = limits.join(runs, "run_id").select(
        "run_id", start["app_id"].alias("app_id"), start["attempt_id"].alias("attempt_id"),
        *sent(START, arrival_us=start["us"], payload=start["payload"], opened=F.col("opened"), **bounds),
    )
    touched = rows.select(*LOG_KEY).union(starts.select(*LOG_KEY)).distinct()
    known = old.join(touched, key_equal(old, touched), "left_semi").select(*LOG_KEY, *sent(STATE, state=F.col("state")))
    passed = rows.unionByName(starts).unionByName(known).groupBy(*LOG_KEY).applyInPandas(_segment_log, FOUND_SCHEMA)
    found = _written(passed, versions.version_path(os.path.join(out_dir, "found"), batch_id))

    new = found.where(F.col("kind") == STATE).select(*LOG_KEY, "state")
    old.join(new, key_equal(old, new), "left_anti").unionByName(new).write.mode("overwrite").parquet(versions.version_path(states, batch_id))

    numbered = found.where(F.col("kind").isin(ROW, LATE))
    dirs = limits.select("run_id", "run_dir")
    events_out = taken.join(numbered, key_equal(taken, numbered, [*LOG_KEY, "seq"])).select(
        *[taken[c] for c in capture.EVENT_COLUMNS], "segment", "kind"
    ).join(dirs, "run_id")
    starts_out = found.where(F.col("kind") == START).join(limits, "run_id").select(
        *LOG_KEY, "seq", F.timestamp_micros(start["us"]).alias("arrival_ts"), F.lit(APPLICATION_START).alias("event_type"),
        start["payload"].alias("payload"), "segment", F.lit(ROW).alias("kind"), "run_dir",
    )
    return events_out.unionByName(starts_out).select(*[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])


def write_per_batch(out_dir: str):
    """A foreachBatch function writing rows and late rows under ``out_dir`` by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:08d}"
        batch.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(out_dir, "output", name))

    return write


def start_segment_stream(
    events: DataFrame,
    app_runs: DataFrame,
    policy: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the segmenting stream; its output and the states of logs go under ``out_dir``, its progress to ``checkpoint``."""
    write = write_per_batch(out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        write(segment_batch(batch, app_runs, policy, out_dir, batch_id), batch_id)

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_segment_output(spark: SparkSession, out_dir: str, kind: str = ROW) -> DataFrame:
    """All rows the segmenting stream has written, of one kind."""
    path = os.path.join(out_dir, "output")
    if not versions.exists(spark, path):
        return spark.createDataFrame([], OUTPUT_SCHEMA).drop("kind")
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.where(F.col("kind") == kind).select(*LOG_KEY, "seq", "segment", "payload", "arrival_ts", "event_type")
