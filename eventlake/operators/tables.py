"""Persistent event tables: an idempotent merge of captured batches and the published typed tables.

A merge adds a version with the events that are new to the deduplicated table
and those whose earlier copy has come to light, and leaves all older files as
they are. Of the stored events, only those of the batch's runs, within the
batch's range of positions, are compared with it. So what a merge shuffles and
writes follows the batch and not the table, and merging a batch twice leaves
the table as it was. Versions keep events that replace stored ones apart, so
that a reader finds the few replaced rows without sorting the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import capture, typed
from eventlake.plans.session import new_work_dir, saved
from eventlake.schemas import LISTENER_EVENTS, LOG_KEY
from eventlake.sources import versions

EVENT_COLUMNS = [f.name for f in LISTENER_EVENTS.fields]
EVENT_KEY = [*LOG_KEY, "seq"]
REPLACING = "replaces=true"


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Events of some versions' folders, each with the number of its ``version``."""
    if not folders:
        return spark.createDataFrame([], LISTENER_EVENTS).withColumn("version", F.lit(0))
    number = F.regexp_extract("_metadata.file_path", r"/v([0-9]+)/replaces=[a-z]+/[^/]+\z", 1).cast("int")
    return spark.read.schema(LISTENER_EVENTS).parquet(*folders).select(*EVENT_COLUMNS, number.alias("version"))


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table as of its last complete merge; empty before the first."""
    paths = [versions.version_path(target, number) for number in versions.versions(spark, target)]
    folders = [os.path.join(path, name) for path in paths for name in versions.children(spark, path) if name.startswith("replaces=")]
    events = _read(spark, folders)
    replacing = [folder for folder in folders if folder.endswith(REPLACING)]
    if replacing:
        newer = _read(spark, replacing).select(*EVENT_KEY, "version")
        events = events.join(newer, capture.key_equal(events, newer, EVENT_KEY) & (events["version"] < newer["version"]), "left_anti")
    return events.select(*EVENT_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch of captured events into the table at ``target``.

    The merge takes effect when its version is complete; one that fails half-way changes nothing.
    """
    incoming = batch.select(*EVENT_COLUMNS)
    done = versions.versions(spark, target)
    both = incoming.withColumn("is_new", F.lit(True))
    if done:
        # Saved, this small table is broadcast, and the stored events stay where they are.
        ranges = saved(incoming.groupBy("run_id").agg(F.min("seq").alias("low"), F.max("seq").alias("high")), "batch-runs")
        stored = read_merged(spark, target)
        near = stored["run_id"].eqNullSafe(ranges["run_id"]) & F.coalesce(stored["seq"].between(ranges["low"], ranges["high"]), F.lit(True))
        both = both.unionByName(stored.join(ranges, near, "left_semi").withColumn("is_new", F.lit(False)))
    # Of equal copies the stored one comes first, so only an earlier copy replaces it.
    first = F.min(F.struct(*capture.copy_order(), "is_new")).alias("k")
    merged = both.groupBy(*EVENT_KEY).agg(first, (F.count_if(~F.col("is_new")) > 0).alias("replaces")).where("k.is_new")
    kept = merged.withColumns({"arrival_ts": F.col("k.a"), "event_type": F.col("k.e"), "payload": F.col("k.p")})
    version = versions.version_path(target, done[-1] + 1 if done else 1)
    kept.select(*EVENT_COLUMNS, "replaces").write.partitionBy("replaces").mode("overwrite").parquet(version)


def publish_typed_tables(spark: SparkSession, events: DataFrame, base: str) -> dict[str, str]:
    """Write the fifteen typed tables from deduplicated events as Parquet tables named under ``base``.

    The deduplicated, classified events are written once first, so the
    fifteen tables read that table instead of deduplicating fifteen times.
    """
    staged_path = new_work_dir(spark, "classified-events")
    typed.classify(capture.dedupe_events(events)).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    paths = {}
    for name, build in typed.TYPED_TABLES.items():
        path = os.path.join(base, name)
        build(staged).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
