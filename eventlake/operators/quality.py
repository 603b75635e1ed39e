"""Reports on how events were captured: kinds, gaps, re-deliveries, late arrivals, bad payloads.

Every report is a grouped aggregate on the log key (partial aggregation on the
map side, one shuffle) or a window partitioned by the log key, so work spreads
over logs. A hot application spreads over many runs, and a run is one log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.json import REASON_EMPTY, REASON_MALFORMED, REASON_MISSING_EVENT
from eventlake.operators.capture import APPLICATION_END
from eventlake.schemas import LOG_KEY

MS_PER_HOUR = 3_600_000.0
STALE_AFTER_HOURS = 24.0


def event_kind_counts(events: DataFrame) -> DataFrame:
    """Per log and event type: events, first and last position, payload bytes."""
    return events.groupBy(*LOG_KEY, "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )


def seq_gap_report(events: DataFrame) -> DataFrame:
    """Positions missing from each log, as runs between two present positions.

    Position 0 counts as present, so a log that starts above 1 has a leading gap.
    """
    present = events.select(*LOG_KEY, "seq").distinct()
    starts = present.select(*LOG_KEY).distinct().withColumn("seq", F.lit(0).cast("bigint"))
    seqs = present.unionByName(starts).distinct()
    w = Window.partitionBy(*LOG_KEY).orderBy("seq")
    pairs = seqs.select(*LOG_KEY, F.lag("seq").over(w).alias("after_seq"), F.col("seq").alias("before_seq"))
    gaps = pairs.where(F.col("after_seq").isNotNull() & (F.col("before_seq") > F.col("after_seq") + 1))
    return gaps.select(
        *LOG_KEY, "after_seq", "before_seq", (F.col("before_seq") - F.col("after_seq") - 1).alias("missing")
    )


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Per log with a repeated position: rows, distinct and repeated positions, exact copies, conflicts.

    Exact copies collapse first (a partial aggregate on the whole row), then
    per position the copies are counted and the bodies compared by their
    smallest and largest value, then per log; a log's rows are never gathered
    in one place.
    """
    body = F.struct(
        F.col("event_type").isNull().alias("e_null"),
        F.coalesce("event_type", F.lit("")).alias("e"),
        F.col("payload").isNull().alias("p_null"),
        F.coalesce("payload", F.lit("")).alias("p"),
    )
    distinct_rows = events.groupBy(*LOG_KEY, "seq", "arrival_ts", "event_type", "payload").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_seq = distinct_rows.groupBy(*LOG_KEY, "seq").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(body).alias("lo"),
        F.max(body).alias("hi"),
    )
    per_log = per_seq.groupBy(*LOG_KEY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_seq"),
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("exact_copies"),
        F.count(F.when(F.col("lo") != F.col("hi"), 1)).alias("conflicting_seq"),
    )
    return per_log.where(F.col("repeated_seq") > 0)


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Events that arrived after some event that follows them in their log, and by how much."""
    timed = events.where(F.col("arrival_ts").isNotNull())
    later = Window.partitionBy(*LOG_KEY).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    with_min = timed.select(*LOG_KEY, "seq", "arrival_ts", F.min("arrival_ts").over(later).alias("next_min"))
    late = with_min.where(F.col("next_min") < F.col("arrival_ts"))
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("next_min")
    return late.select(*LOG_KEY, "seq", "arrival_ts", F.floor(delay_us / 1000).cast("bigint").alias("delay_ms"))


def bad_event_summary(judged: DataFrame) -> DataFrame:
    """Per log: rows caught by each quarantine reason and the share of bad rows."""
    counts = judged.groupBy(*LOG_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reason") == REASON_EMPTY, 1)).alias("empty"),
        F.count(F.when(F.col("reason") == REASON_MALFORMED, 1)).alias("malformed_json"),
        F.count(F.when(F.col("reason") == REASON_MISSING_EVENT, 1)).alias("missing_event"),
    )
    bad = F.col("empty") + F.col("malformed_json") + F.col("missing_event")
    return counts.withColumn("bad_share", bad.cast("double") / F.col("rows"))


def payload_size_histogram(events: DataFrame) -> DataFrame:
    """Payload sizes per event type in power-of-two byte buckets.

    The bucket is the position of the highest set bit, computed on the exact
    integer size so no floating-point logarithm can misplace a power of two.
    """
    sized = events.where(F.col("payload").isNotNull() & (F.length("payload") > 0)).select(
        "event_type", F.octet_length("payload").cast("bigint").alias("size")
    )
    bucket = (F.length(F.bin("size")) - 1).cast("int")
    return sized.groupBy("event_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
    )


def hourly_active_runs(events: DataFrame) -> DataFrame:
    """Runs active in each UTC hour from the first to the last arrival, empty hours included.

    Each run contributes one row per hour its span meets; the hour grid comes
    from the table's own first and last arrival, so its size follows the time
    span and not the row count.
    """
    timed = events.where(F.col("arrival_ts").isNotNull())
    spans = timed.groupBy("run_id").agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    per_hour = (
        spans.select(
            "run_id",
            F.explode(
                F.sequence(F.date_trunc("hour", "first"), F.date_trunc("hour", "last"), F.expr("INTERVAL 1 HOUR"))
            ).alias("hour"),
        )
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("active_runs"))
    )
    bounds = timed.agg(
        F.date_trunc("hour", F.min("arrival_ts")).alias("lo"), F.date_trunc("hour", F.max("arrival_ts")).alias("hi")
    )
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return grid.join(per_hour, "hour", "left").select(
        "hour", F.coalesce(F.col("active_runs"), F.lit(0)).cast("bigint").alias("active_runs")
    )


def open_log_report(events: DataFrame) -> DataFrame:
    """Logs with no application end: rows seen, last position and arrival, idle hours, staleness.

    Idle time is measured against the latest arrival of the whole table,
    evaluated once as a scalar subquery.
    """
    per_log = events.groupBy(*LOG_KEY).agg(
        F.max(F.when(F.col("event_type") == APPLICATION_END, 1)).alias("has_end"),
        F.count_distinct("seq").alias("rows_seen"),
        F.max("seq").alias("last_seq"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    ref_ts = events.select(F.max("arrival_ts")).scalar()
    open_logs = per_log.where(F.col("has_end").isNull())
    idle = (F.unix_micros(ref_ts) - F.unix_micros("last_arrival_ts")) / F.lit(MS_PER_HOUR * 1000)
    return open_logs.select(
        *LOG_KEY,
        "rows_seen",
        "last_seq",
        "last_arrival_ts",
        idle.alias("idle_hours"),
        F.coalesce(idle > STALE_AFTER_HOURS, F.lit(False)).alias("stale"),
    )


def heavy_hitter_event_kinds(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Event kinds making up at least ``min_share`` of a day's captured events, with their counts.

    The counts are exact: a partial aggregate per (day, kind) is as cheap as a
    sketch here, since kinds are few, and meets any error bound.
    """
    timed = events.where(F.col("arrival_ts").isNotNull()).select(
        F.to_date("arrival_ts").alias("day"), "event_type"
    )
    counts = timed.groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("count_estimate"))
    totals = counts.groupBy("day").agg(F.sum("count_estimate").cast("bigint").alias("day_rows"))
    j = counts.join(totals, "day")
    return j.where(F.col("count_estimate") >= F.lit(min_share) * F.col("day_rows")).select(
        "day", "event_type", "count_estimate", "day_rows"
    )
