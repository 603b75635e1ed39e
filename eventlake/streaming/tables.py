"""Streaming jobs that keep tables current as captured events arrive.

* Log status: per-log state holds the positions seen (as compact ranges, one
  more per gap), the last position and arrival and the first end; each
  micro-batch's changed logs replace their rows in a status table, written as
  a new version named by the batch id.
* Hourly volume: the kept copy of each (log, seq) is held in state; when a copy
  that comes first in the deduplication order arrives, its count moves from
  the old (hour, kind) to the new one. Each micro-batch adds its changes to a
  small counts table, again versioned by batch id, so every row counts however
  late it arrives.
* Typed tables: a streaming deduplication keeps the first processed copy of
  each (log, seq); each micro-batch appends its new events' rows to the
  fifteen typed tables, in folders named by batch id.

Writing per batch id makes a re-run batch replace its own output, so a
restart from the checkpoint neither loses nor doubles anything.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlake.operators import typed
from eventlake.operators.capture import APPLICATION_END
from eventlake.schemas import LOG_KEY
from eventlake.sources import versions
from eventlake.streaming.segments import add_ranges
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

STATUS_COLUMNS = ["run_id", "app_id", "attempt_id", "events", "last_seq", "last_arrival_ts", "status", "end_seq"]


def latest_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a table kept by a streaming job."""
    newest = versions.latest(spark, path)
    return spark.createDataFrame([], schema) if newest is None else spark.read.parquet(newest)


# Log status -----------------------------------------------------------------


STATUS_STATE = "ranges string, last_seq long, last_arrival long, end_seq long"
UPDATE_SCHEMA = (
    "run_id string, app_id string, attempt_id string, events long, last_seq long, last_arrival_ts timestamp, end_seq long"
)


def _log_status(key, pdfs, state):
    if state.exists:
        ranges_text, last_seq, last_arrival, end_seq = state.get
        ranges = json.loads(ranges_text)
    else:
        ranges, last_seq, last_arrival, end_seq = [], None, None, None
    for pdf in pdfs:
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        ranges = add_ranges(ranges, seqs)
        top = int(seqs.max())
        last_seq = top if last_seq is None else max(last_seq, top)
        arrivals = pdf["arrival_us"].dropna()
        if len(arrivals):
            a = int(arrivals.max())
            last_arrival = a if last_arrival is None or pd.isna(last_arrival) else max(int(last_arrival), a)
        ends = pdf.loc[pdf["event_type"] == APPLICATION_END, "seq"]
        if len(ends):
            e = int(ends.min())
            end_seq = e if end_seq is None or pd.isna(end_seq) else min(int(end_seq), e)
    last_arrival = None if last_arrival is None or pd.isna(last_arrival) else int(last_arrival)
    end_seq = None if end_seq is None or pd.isna(end_seq) else int(end_seq)
    state.update((json.dumps(ranges), int(last_seq), last_arrival, end_seq))
    events = sum(hi - lo + 1 for lo, hi in ranges)
    arrival = None if last_arrival is None else pd.Timestamp(last_arrival, unit="us")
    return iter([pd.DataFrame({
        "run_id": [key[0]], "app_id": [key[1]], "attempt_id": [key[2]], "events": [events],
        "last_seq": [int(last_seq)], "last_arrival_ts": [arrival], "end_seq": [end_seq],
    })])


def status_updates(events: DataFrame) -> DataFrame:
    """Streaming per-log totals: distinct positions (kept as compact ranges), last position and arrival, first end."""
    slim = events.select(*LOG_KEY, "seq", F.unix_micros("arrival_ts").alias("arrival_us"), "event_type")
    return slim.groupBy(*LOG_KEY).applyInPandasWithState(
        _log_status, UPDATE_SCHEMA, STATUS_STATE, "update", GroupStateTimeout.NoTimeout
    )


STATUS_SCHEMA = (
    "run_id string, app_id string, attempt_id string, events long, last_seq long, last_arrival_ts timestamp, "
    "status string, end_seq long"
)


def merge_status(status_dir: str):
    """foreachBatch: replace the changed logs' rows of the status table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = os.path.join(status_dir, f"changed-{batch_id:08d}")
        batch.write.mode("overwrite").parquet(written)  # once: the state function runs again for each use of the batch
        changed = spark.read.parquet(written).select(
            *LOG_KEY, "events", "last_seq", "last_arrival_ts",
            F.when(F.col("end_seq").isNotNull(), "ended").otherwise("running").alias("status"), "end_seq",
        )
        prev = versions.latest(spark, status_dir, batch_id)
        if prev is not None:
            old = spark.read.parquet(prev)
            keep = old.join(changed, [old[k].eqNullSafe(changed[k]) for k in LOG_KEY], "left_anti")
            changed = keep.unionByName(changed)
        changed.write.mode("overwrite").parquet(versions.version_path(status_dir, batch_id))

    return merge


def start_status_stream(events: DataFrame, status_dir: str, checkpoint: str):
    return (
        status_updates(events)
        .writeStream.outputMode("update")
        .foreachBatch(merge_status(status_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Hourly volume ----------------------------------------------------------------

KEPT_SCHEMA = "run_id string, app_id string, attempt_id string, seq long, arrival_ts timestamp, event_type string, batch int"


def copy_order() -> list[Column]:
    """The copy of a (log, seq) that comes first in this order counts, as in ``capture.dedupe_events``."""
    return [c for name in ("arrival_ts", "payload", "event_type") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]


def kept_copies(events: DataFrame) -> DataFrame:
    """Streaming choice of the copy that counts for each (log, seq), the same as in ``capture.dedupe_events``.

    A built-in aggregate, so its state never leaves the JVM. It holds the chosen
    copy's payload, which decides between copies that arrived at the same time: with many
    events, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    first = events.groupBy(*LOG_KEY, "seq").agg(F.min(F.struct(*copy_order())).alias("kept"))
    return first.select(*LOG_KEY, "seq", "kept.arrival_ts", "kept.event_type")


def start_volume_stream(events: DataFrame, kept_dir: str, checkpoint: str):
    """Keep, for each micro-batch, the time and kind of every (log, seq) whose chosen copy is new."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(kept_dir, f"batch={batch_id}"))

    writer = kept_copies(events).writeStream.outputMode("update").foreachBatch(keep)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def hourly_volume(spark: SparkSession, kept_dir: str) -> DataFrame:
    """Events by hour of arrival and kind (``window_start, window_end, event_type, events``), from the copies kept so far."""
    if not versions.exists(spark, kept_dir):
        kept = spark.createDataFrame([], KEPT_SCHEMA)
    else:
        kept = spark.read.schema(KEPT_SCHEMA).option("basePath", kept_dir).parquet(kept_dir)
    latest = kept.groupBy(*LOG_KEY, "seq").agg(F.max_by(F.struct("arrival_ts", "event_type"), "batch").alias("kept"))
    hour = F.date_trunc("hour", "kept.arrival_ts")
    counts = latest.where(F.col("kept.arrival_ts").isNotNull()).groupBy(hour.alias("window_start"), F.col("kept.event_type").alias("event_type")).agg(F.count("*").alias("events"))
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "event_type", "events")


# Typed tables -------------------------------------------------------------------


def append_typed(base: str):
    """foreachBatch: append a micro-batch's new events to the fifteen typed tables."""

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = os.path.join(base, "_batches", f"batch={batch_id:08d}")
        typed.classify(batch).write.mode("overwrite").parquet(staged)
        events = spark.read.parquet(staged)
        for name, build in typed.TYPED_TABLES.items():
            build(events).write.mode("overwrite").parquet(os.path.join(base, name, f"batch={batch_id:08d}"))

    return append


def start_typed_stream(events: DataFrame, base: str, checkpoint: str):
    first_copies = events.dropDuplicates([*LOG_KEY, "seq"])
    return (
        first_copies.writeStream.outputMode("append")
        .foreachBatch(append_typed(base))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def typed_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each typed table kept by the typed stream."""
    rows = []
    for name in typed.TYPED_TABLES:
        path = os.path.join(base, name)
        n = spark.read.parquet(path).count() if versions.exists(spark, path) else 0
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, rows long")
