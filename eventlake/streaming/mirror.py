"""The mirror as a streaming job: segment events as they arrive and publish finished segments as files.

The segmenter (``streaming.segments``) numbers each log's rows across
micro-batches. Each micro-batch then

1. lands its rows, and its late rows, in a folder named by the batch id;
2. updates a small per-log progress table (highest segment, the batch in which
   that segment began, closed);
3. publishes every segment that has become finished — a later segment of its
   log has begun, or the log is closed — through the log sink, reading only the
   batches since the oldest segment now finished began;
4. writes the log's marker, ``.inprogress`` until the log is closed.

When the input is exhausted, ``finish`` publishes the open last segment of
every log that never ended. Files are written whole under a temporary name
and renamed, and every output is keyed by batch id, so a re-run batch writes
the same files and manifest rows again instead of new ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.capture import APPLICATION_END, key_equal
from eventlake.schemas import LOG_KEY
from eventlake.sources import sink, versions
from eventlake.sources.store import open_fs, placement
from eventlake.streaming import segments as stream_segments
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

# Stored logs without a start event have no application id; the name of their folder tells them apart.
STREAM_KEY = [*LOG_KEY, "source_name"]
PROGRESS_SCHEMA = (
    "run_id string, app_id string, attempt_id string, source_name string, run_dir string, "
    "max_segment int, open_since int, closed boolean, is_complete boolean"
)

# Segmented rows with their run's folder; batch and kind are partitions. Columns a stream lacks are null.
LANDED_SCHEMA = (
    "run_id string, app_id string, attempt_id string, seq long, segment int, payload string, "
    "arrival_ts timestamp, event_type string, run_dir string, source_name string, is_complete boolean"
)


def _remove_open_markers(place: Callable[[str], str]):
    def remove(rows):
        for r in rows:
            fs, p = open_fs(place(r["marker"]))
            if fs.get_file_info(p).type != FileType.NotFound:
                fs.delete_file(p)

    return remove


def landed_rows(spark: SparkSession, out_dir: str, kind: str = stream_segments.ROW) -> DataFrame:
    """Rows of one kind from every batch, with their ``batch``."""
    path = os.path.join(out_dir, "landed")
    schema = f"{LANDED_SCHEMA}, batch int, kind string"
    return spark.read.schema(schema).option("basePath", path).parquet(path).where(F.col("kind") == kind).drop("kind")


def publish(spark: SparkSession, out_dir: str, root: str | None, logs: DataFrame, name: str) -> None:
    """Write the files of the segments ``first`` to ``last`` of each log and save their manifest.

    ``logs`` has one row a log, with the batch ``since`` which those segments began.
    """
    since = logs.agg(F.min("since")).first()[0]
    rows = landed_rows(spark, out_dir).where(F.col("batch") >= F.lit(since))
    wanted = key_equal(rows, logs, STREAM_KEY) & rows["segment"].between(logs["first"], logs["last"])
    placed = sink.with_file_paths(rows.join(logs, wanted, "left_semi"), name_col="source_name")
    manifest = os.path.join(out_dir, "manifest", f"batch={name}")
    sink.stage_segment_files(placed, root).write.mode("overwrite").parquet(manifest)
    staged = spark.read.schema(sink.STAGED_SCHEMA).parquet(manifest)
    sink.publish(staged, root, markers=False, record=os.path.join(out_dir, "published"))


def publish_batch(out_dir: str, root: str | None):
    """foreachBatch: land rows, update progress, publish finished segments, write markers."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(out_dir, "landed", f"batch={batch_id}"))
        # Stored rows say whether their log is complete, but may go on after any event.
        ended = F.col("is_complete").isNull() & F.coalesce(F.col("event_type") == APPLICATION_END, F.lit(False))
        touched = landed_rows(spark, out_dir).where(F.col("batch") == batch_id).groupBy(*STREAM_KEY).agg(
            F.first("run_dir").alias("run_dir"),
            F.max("segment").alias("max_segment"),
            F.max(ended).alias("closed"),
            F.max(F.coalesce(F.col("is_complete"), ended)).alias("is_complete"),
        )
        progress_dir = os.path.join(out_dir, "progress")
        before = versions.latest(spark, progress_dir, batch_id)
        old = spark.createDataFrame([], PROGRESS_SCHEMA) if before is None else spark.read.schema(PROGRESS_SCHEMA).parquet(before)
        went_on = touched["max_segment"] == old["max_segment"]
        moved = touched.join(old, key_equal(touched, old, STREAM_KEY), "left").select(
            *[touched[k] for k in STREAM_KEY],
            touched["run_dir"],
            touched["max_segment"],
            F.when(went_on, old["open_since"]).otherwise(batch_id).alias("open_since"),
            touched["closed"],
            touched["is_complete"],
            F.coalesce(old["max_segment"], F.lit(1)).alias("first"),
            F.coalesce(old["open_since"], F.lit(batch_id)).alias("since"),
        )
        moved_path = os.path.join(out_dir, "moved", f"batch={batch_id}")
        moved.write.mode("overwrite").parquet(moved_path)
        moved = spark.read.parquet(moved_path)
        same = old.join(moved, key_equal(old, moved, STREAM_KEY), "left_anti")
        same.unionByName(moved.drop("first", "since")).write.mode("overwrite").parquet(versions.version_path(progress_dir, batch_id))

        last = F.when(F.col("closed"), F.col("max_segment")).otherwise(F.col("max_segment") - 1)
        finished = moved.select(*STREAM_KEY, "first", last.alias("last"), "since").where(F.col("first") <= F.col("last"))
        publish(spark, out_dir, root, finished, str(batch_id))
        write_progress_markers(moved, root)

    return run


def _log_dirs(progress: DataFrame) -> DataFrame:
    named = sink.with_file_paths(progress.withColumn("segment", F.lit(1)), name_col="source_name")
    return named.select("log_dir", "is_complete")


def write_progress_markers(progress: DataFrame, root: str | None) -> None:
    """Markers of the given logs: ``.inprogress`` while open; on close the open marker is replaced."""
    logs = _log_dirs(progress)
    sink.write_markers(logs, root)
    closed = logs.where(F.col("is_complete"))
    name = F.regexp_extract(F.col("log_dir"), r"eventlog_v2_([^/]*)\z", 1)
    open_markers = closed.select(F.concat("log_dir", F.lit("/appstatus_"), name, F.lit(".inprogress")).alias("marker"))
    open_markers.foreachPartition(_remove_open_markers(placement(progress.sparkSession, root)))


def start_mirror_stream(
    events: DataFrame, app_runs: DataFrame, policy: DataFrame, out_dir: str, checkpoint: str, root: str | None
):
    """Start the streaming mirror; run directories come from each active run's base."""
    from eventlake.functions.paths import normalize_uri

    run_dir = normalize_uri(F.concat(F.col("base_dir"), F.lit("/"), F.col("run_id"), F.lit("/")))
    placed = policy.withColumn("run_dir", run_dir).where(F.col("run_dir").isNotNull())
    publish_rows = publish_batch(out_dir, root)

    def run(batch: DataFrame, batch_id: int) -> None:
        publish_rows(stream_segments.segment_batch(batch, app_runs, placed, out_dir, batch_id), batch_id)

    return events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(spark: SparkSession, out_dir: str, root: str | None) -> DataFrame:
    """Publish the open segments left at the end of input, and return the full manifest.

    ``is_complete`` comes from each log's final progress.
    """
    newest = versions.latest(spark, os.path.join(out_dir, "progress"))
    if newest is None:
        return spark.createDataFrame([], sink.MANIFEST_SCHEMA)
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(newest)
    still_open = progress.where(~F.col("closed")).select(
        *STREAM_KEY, F.col("max_segment").alias("first"), F.col("max_segment").alias("last"), F.col("open_since").alias("since")
    )
    publish(spark, out_dir, root, still_open, "final")
    manifest = spark.read.schema(sink.MANIFEST_SCHEMA).parquet(os.path.join(out_dir, "manifest")).drop("batch", "is_complete")
    placed = manifest.withColumn("log_dir", F.regexp_extract("path", r"\A(.*)/[^/]*\z", 1))
    return placed.join(_log_dirs(progress), "log_dir").select(*LOG_KEY, "segment", "path", "rows", "bytes", "is_complete")


def publication_lags(spark: SparkSession, out_dir: str, manifest: DataFrame) -> DataFrame:
    """Per file of the ``manifest``: when its last event arrived, when the file appeared, and the milliseconds between.

    A batch that runs again after a failure adds a record of the files that it finds; the earliest one counts.
    """
    records = spark.read.schema("path string, published_ts timestamp").parquet(os.path.join(out_dir, "published"))
    appeared = records.groupBy("path").agg(F.min("published_ts").alias("published_ts"))
    named = sink.with_file_paths(landed_rows(spark, out_dir), name_col="source_name")
    arrived = named.groupBy("path").agg(F.max("arrival_ts").alias("last_arrival_ts"))
    lag = F.floor((F.unix_micros("published_ts") - F.unix_micros("last_arrival_ts")) / 1000).alias("lag_ms")
    return manifest.join(appeared, "path").join(arrived, "path").select(*LOG_KEY, "segment", "path", "rows", "last_arrival_ts", "published_ts", lag)


def start_copy_stream(rows: DataFrame, out_dir: str, checkpoint: str, root: str | None = None):
    """Start copying a stream of stored, segmented rows to log files of their own.

    ``rows`` holds the log key, ``seq``, ``segment``, ``event_type``, ``payload``,
    ``is_complete``, ``run_dir`` and ``source_name``, each log's rows in ascending
    ``seq``. A segment's file appears once a later segment of its log has been
    seen; ``finish`` writes the last ones at the end of input.
    """
    sent = rows.select(
        *LOG_KEY, "seq", "segment", "payload", F.lit(None).cast("timestamp").alias("arrival_ts"), "event_type", "run_dir",
        "source_name", F.coalesce("is_complete", F.lit(False)).alias("is_complete"), F.lit(stream_segments.ROW).alias("kind"),
    )
    writer = sent.writeStream.foreachBatch(publish_batch(out_dir, root)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
