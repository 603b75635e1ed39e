"""Typed event tables kept in step with a store of logs, loading only logs whose files changed.

Each sync appends the rows of new and changed logs to the fifteen tables, in a
folder named by its number. An index then tells, for every log of the store,
what its files looked like and which sync holds its rows. The index is written
last and takes effect as a whole: rows that it doesn't name, of deleted logs, of
earlier states of a log or of a sync that stopped half-way, are not part of the
tables. They stay on disk until their folder is cleared away.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import stored, typed
from eventlake.plans.session import saved
from eventlake.sources import versions

INDEX = "_logs"
UNREADABLE = "_unreadable"
INDEX_SCHEMA = "log_dir string, run_id string, files long, state long, sync int"


def log_states(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``log_dir, run_id, files, state, is_listed`` of every log: a hash of its segment files' paths, sizes and times of change.

    A log with lines of a file that isn't listed has ``is_listed`` false: nothing tells whether that file changed.
    """
    listed = stored.segment_files(listing.select("path", "size_bytes", "modified_ts").distinct())
    unlisted = lines.select(F.col("file_path").alias("path")).distinct().join(listing, "path", "left_anti")
    unlisted = unlisted.select("path", F.lit(None).cast("long").alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified_ts"))
    files = listed.withColumn("is_listed", F.lit(True)).unionByName(stored.segment_files(unlisted).withColumn("is_listed", F.lit(False)))
    return files.groupBy("log_dir", "run_id").agg(
        F.count("*").alias("files"), F.bit_xor(F.xxhash64("path", "size_bytes", "modified_ts")).alias("state"), F.min("is_listed").alias("is_listed")
    )


def current_logs(spark: SparkSession, base: str) -> DataFrame:
    """The index as of the last complete sync; empty before the first."""
    newest = versions.latest(spark, os.path.join(base, INDEX))
    return spark.createDataFrame([], INDEX_SCHEMA) if newest is None else spark.read.schema(INDEX_SCHEMA).parquet(newest)


def sync_event_tables(lines: DataFrame, listing: DataFrame, base: str) -> None:
    """Bring the tables under ``base`` to the state of the store.

    A sync of an unchanged store writes nothing. One that stopped is simply run again. Files with a
    codec that can't be read are listed in a table of their own, beside the index.
    """
    spark = lines.sparkSession
    index = os.path.join(base, INDEX)
    done = versions.versions(spark, index)
    number = done[-1] + 1 if done else 1
    before = current_logs(spark, base)
    now = saved(log_states(lines, listing), "store-state")
    same = now.where("is_listed").join(before, ["log_dir", "run_id", "files", "state"]).select(*before.columns)
    changed = now.join(same, "log_dir", "left_anti")
    if done and changed.isEmpty() and before.join(now, "log_dir", "left_anti").isEmpty():
        return

    of_changed = lines.withColumn("log_dir", stored.path_parts(F.col("file_path"))["log_dir"]).join(changed, "log_dir", "left_semi").drop("log_dir")
    rows = stored.load_stored_logs(of_changed, listing).withColumnRenamed("event_type", "event_name")
    # Typed tables hand the log key on as it is, so the log's folder travels as its run.
    events = saved(rows.withColumn("run_id", stored.path_parts(F.col("file_path"))["log_dir"]), "changed-logs")
    for name, build in typed.TYPED_TABLES.items():
        table = build(events).withColumnRenamed("run_id", "log_dir")
        run_id = F.regexp_extract("log_dir", r"([^/]+)/[^/]+\z", 1).alias("run_id")
        table.select("log_dir", run_id, *table.columns[1:]).write.mode("overwrite").parquet(os.path.join(base, name, f"sync={number}"))
    unreadable = stored.rejected_files(lines, listing)
    unreadable.write.mode("overwrite").parquet(versions.version_path(os.path.join(base, UNREADABLE), number))
    loaded = changed.select("log_dir", "run_id", "files", "state", F.lit(number).alias("sync"))
    same.unionByName(loaded).write.mode("overwrite").parquet(versions.version_path(index, number))


def read_synced(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A typed table as of the last complete sync, with each row's ``log_dir``."""
    rows = spark.read.parquet(os.path.join(base, name))
    return rows.join(current_logs(spark, base).select("log_dir", "sync"), ["log_dir", "sync"], "left_semi").drop("sync")


def synced_rows(spark: SparkSession, base: str) -> DataFrame:
    """``log_dir, run_id, table_name, rows`` for every log and table that holds rows of it."""
    tables = [read_synced(spark, base, name).groupBy("log_dir", "run_id", F.lit(name).alias("table_name")) for name in typed.TYPED_TABLES]
    return reduce(DataFrame.unionByName, [table.agg(F.count("*").alias("rows")) for table in tables])
