"""Jobs that maintain persistent event tables: the merged capture table and the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import synced, tables
from eventlake.plans.session import new_work_dir
from eventlake.sources.tables import Tables


def upsert_captured_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the captured events into a persistent deduplicated table, one weekly load at a time.

    Loads are the events of each UTC week of arrival (events without an
    arrival form their own load). The last load is merged a second time, which
    must leave the table as it was. Returns the final table.
    """
    events = Tables(spark, tables_dir).listener_events
    arrival = F.col("arrival_ts")
    weeks = events.select(F.date_trunc("week", arrival).alias("w")).distinct().orderBy(F.asc_nulls_last("w")).collect()
    path = target or new_work_dir(spark, "captured-events")
    # A range of arrival times, unlike a truncated one, lets the scan skip other weeks.
    week = F.expr("INTERVAL 7 DAYS")
    loads = [arrival.isNull() if w is None else (arrival >= F.lit(w)) & (arrival < F.lit(w) + week) for (w,) in weeks]
    for load in loads + loads[-1:]:
        tables.merge_batch(spark, events.where(load), path)
    return tables.read_merged(spark, path)


def publish_typed_event_tables(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Write the fifteen typed tables under ``base`` and report each one's row count."""
    events = Tables(spark, tables_dir).listener_events
    paths = tables.publish_typed_tables(spark, events, base or new_work_dir(spark, "typed-tables"))
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def sync_event_tables(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Bring the typed tables under ``base`` to the state of the stored logs; the rows that each log has in each table."""
    t = Tables(spark, tables_dir)
    target = base or new_work_dir(spark, "synced-tables")
    synced.sync_event_tables(t.log_file_lines, t.storage_listing, target)
    return synced.synced_rows(spark, target)
