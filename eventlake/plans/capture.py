"""Jobs over the captured listener events: dedupe, judge, filter, close and start logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import capture
from eventlake.plans.session import new_work_dir
from eventlake.sources.tables import Tables


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log and position with the number of delivered copies."""
    return capture.dedupe_events(Tables(spark, tables_dir).listener_events)


def quarantine_bad_events(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every captured row with the reason its payload is bad (null when good).

    The bad rows are also written, with their reason, to a quarantine table at
    ``quarantine_path`` (a fresh folder under the shared checkpoint folder by
    default), so they can be inspected while the good rows go on.
    """
    judged = capture.with_bad_reason(Tables(spark, tables_dir).listener_events)
    target = quarantine_path or new_work_dir(spark, "quarantine")
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(target)
    return judged


def filter_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows without the six kinds the mirror never writes."""
    return capture.filter_event_types(Tables(spark, tables_dir).listener_events)


def close_at_application_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows up to each log's first application end, with completeness."""
    return capture.close_at_application_end(Tables(spark, tables_dir).listener_events)


def with_start_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows plus one rebuilt start event per run that has events."""
    t = Tables(spark, tables_dir)
    return capture.with_start_event(t.listener_events, t.app_runs)
