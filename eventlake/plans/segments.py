"""Jobs that number each captured log's segments by size, by elapsed time, or by its run's policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import capture, mirror, policy, segments
from eventlake.sources.tables import Tables


def segment_by_size(spark: SparkSession, tables_dir: str, max_bytes: int = segments.DEFAULT_MAX_BYTES) -> DataFrame:
    events = capture.dedupe_events(Tables(spark, tables_dir).listener_events)
    return segments.segment_by_size(events, max_bytes)


def segment_by_interval(
    spark: SparkSession, tables_dir: str, interval_ms: int = segments.DEFAULT_INTERVAL_MS
) -> DataFrame:
    events = capture.dedupe_events(Tables(spark, tables_dir).listener_events)
    return segments.segment_by_interval(events, interval_ms)


def segment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    events = capture.dedupe_events(t.listener_events)
    return segments.segment_with_policy(events, policy.resolve_log_policy(t.conf_entries))


def segment_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sizes of every mirrored log against its run's limits, to find limits that cut far too often or never."""
    t = Tables(spark, tables_dir)
    return mirror.segment_size_report(t.listener_events, t.app_runs, policy.resolve_log_policy(t.conf_entries))
