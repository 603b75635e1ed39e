"""Executor, exclusion and scheduling analytics over the typed tables.

Pairing of related events (added and removed, excluded and readmitted,
unschedulable and schedulable again) is done with windows partitioned by the
log and the paired entity, or with partial aggregates over structs led by
``seq``; a log's events are never collected into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.capture import key_equal
from eventlake.operators.stages import millis_between, without_numbers
from eventlake.schemas import LOG_KEY

MICROS_PER_HOUR = 3_600_000_000.0


def executor_lifetimes(executors: DataFrame) -> DataFrame:
    """One row per executor of a log: host, cores, addition, removal, reason and lifetime."""
    rows = executors.where(F.col("executor_id").isNotNull())
    added = F.col("action") == "added"
    removed = F.col("action") == "removed"
    life = rows.groupBy(*LOG_KEY, "executor_id").agg(
        F.min(F.when(added, F.col("event_time"))).alias("added_time"),
        F.min(F.when(added, F.struct("seq", "host", "total_cores"))).alias("a"),
        F.min(F.when(removed, F.col("event_time"))).alias("removed_time"),
        F.min(F.when(removed, F.struct("seq", "removed_reason"))).alias("r"),
    )
    return life.select(
        *LOG_KEY,
        "executor_id",
        F.col("a.host").alias("host"),
        F.col("a.total_cores").alias("total_cores"),
        "added_time",
        "removed_time",
        F.col("r.removed_reason").alias("removed_reason"),
        millis_between(F.col("added_time"), F.col("removed_time")).alias("lifetime_ms"),
    )


def log_end_times(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """Each log's end: its first application end event's time, else its latest arrival."""
    first_end = (
        app_events.where(F.col("action") == "end")
        .groupBy(*LOG_KEY)
        .agg(F.min(F.struct("seq", "event_time")).alias("e"))
        .select(*LOG_KEY, F.col("e.event_time").alias("end_event_time"))
    )
    last_arrival = events.groupBy(*LOG_KEY).agg(F.max("arrival_ts").alias("last_arrival"))
    j = last_arrival.alias("l").join(first_end.alias("f"), key_equal(last_arrival.alias("l"), first_end.alias("f")), "full")
    return j.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"f.{k}")).alias(k) for k in LOG_KEY],
        F.coalesce(F.col("f.end_event_time"), F.col("l.last_arrival")).alias("log_end"),
    )


def executor_core_hours(lifetimes: DataFrame, ends: DataFrame) -> DataFrame:
    """Per log: executors and core-hours, open executors counted until the log's end."""
    live = lifetimes.where(F.col("added_time").isNotNull()).alias("x")
    e = ends.alias("e")
    j = live.join(e, key_equal(live, e), "left")
    end = F.coalesce(F.col("x.removed_time"), F.col("e.log_end"))
    span_us = F.greatest(F.unix_micros(end) - F.unix_micros(F.col("x.added_time")), F.lit(0))
    share = F.coalesce(F.col("x.total_cores"), F.lit(0)) * F.coalesce(span_us / F.lit(MICROS_PER_HOUR), F.lit(0.0))
    return j.groupBy(*[F.col(f"x.{k}").alias(k) for k in LOG_KEY]).agg(
        F.count(F.lit(1)).alias("executors"),
        F.sum(share).cast("double").alias("core_hours"),
    )


def peak_concurrent_executors(lifetimes: DataFrame) -> DataFrame:
    """Per log: the most executors alive at once and the first instant it happened.

    A sweep over the log's change points: +1 at each addition and -1 at each
    removal (a removal at the same instant counts first, as lifetimes end
    exclusively), summed per instant and accumulated in time order.
    Executors removed no later than they were added are never alive.
    """
    live = lifetimes.where(F.col("added_time").isNotNull())
    alive = live.where(F.col("removed_time").isNull() | (F.col("removed_time") > F.col("added_time")))
    changes = alive.select(*LOG_KEY, F.col("added_time").alias("t"), F.lit(1).alias("d")).unionByName(
        alive.where(F.col("removed_time").isNotNull()).select(*LOG_KEY, F.col("removed_time").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = changes.groupBy(*LOG_KEY, "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*LOG_KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_instant.select(*LOG_KEY, "t", F.sum("d").over(w).alias("n"))
    peak = running.groupBy(*LOG_KEY).agg(
        F.max(F.struct(F.col("n"), F.negative(F.unix_micros("t")).alias("neg_t"))).alias("p")
    )
    logs = live.groupBy(*LOG_KEY).agg(F.min("added_time").alias("first_added"))
    j = logs.alias("l").join(peak.alias("p"), key_equal(logs.alias("l"), peak.alias("p")), "left")
    return j.select(
        *[F.col(f"l.{k}").alias(k) for k in LOG_KEY],
        F.coalesce(F.col("p.p.n"), F.lit(0)).cast("bigint").alias("peak_executors"),
        F.coalesce(F.timestamp_micros(-F.col("p.p.neg_t")), F.col("l.first_added")).alias("peak_time"),
    )


def executor_removal_reasons(executors: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Executor removals grouped by a normalized reason, with logs and hosts affected."""
    removed = executors.where(F.col("action") == "removed").alias("r")
    hosts = lifetimes.select(*LOG_KEY, "executor_id", "host").alias("h")
    cond = key_equal(removed, hosts) & (F.col("r.executor_id") == F.col("h.executor_id"))
    j = removed.join(hosts, cond, "left")
    reason = F.coalesce(without_numbers(F.lower("r.removed_reason")), F.lit("(none)"))
    return j.groupBy(reason.alias("reason_class")).agg(
        F.count(F.lit(1)).alias("removals"),
        F.count_distinct(F.struct(*[F.col(f"r.{k}") for k in LOG_KEY])).alias("logs"),
        F.count_distinct(F.col("h.host")).alias("hosts"),
    )


def exclusion_episodes(exclusions: DataFrame) -> DataFrame:
    """Executor exclusion episodes: from an exclusion to the next readmission.

    Episodes are numbered by a running count of the exclusions that open one
    (the first row, or one that follows a readmission), per log and executor.
    """
    rows = exclusions.where(~F.col("is_legacy_name") & F.col("executor_id").isNotNull())
    w = Window.partitionBy(*LOG_KEY, "executor_id").orderBy("seq")
    prev = F.lag("action").over(w)
    opens = (F.col("action") == "excluded") & (prev.isNull() | (prev == "readmitted"))
    marked = rows.withColumn("opens", opens.cast("int"))
    numbered = marked.withColumn(
        "episode", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where(F.col("episode") > 0)
    ex = F.col("action") == "excluded"
    episodes = numbered.groupBy(*LOG_KEY, "executor_id", "episode").agg(
        F.min(F.when(ex, F.struct("seq", "event_time"))).alias("first"),
        F.min(F.when(~ex, F.struct("seq", "event_time"))).alias("readmit"),
        F.max(F.when(ex, F.col("task_failures"))).alias("task_failures"),
    )
    return episodes.select(
        *LOG_KEY,
        "executor_id",
        F.col("first.seq").alias("excluded_seq"),
        F.col("first.event_time").alias("excluded_time"),
        F.col("readmit.event_time").alias("readmitted_time"),
        millis_between(F.col("first.event_time"), F.col("readmit.event_time")).alias("duration_ms"),
        F.col("task_failures").cast("int").alias("task_failures"),
    )


def host_exclusion_counts(nodes: DataFrame, stage_excl: DataFrame) -> DataFrame:
    """Per host: exclusions for a whole application and for single stages, and logs affected."""
    app = nodes.where((F.col("action") == "excluded") & ~F.col("is_legacy_name")).select(
        *LOG_KEY, "host", F.lit(1).alias("a"), F.lit(0).alias("s")
    )
    stage = stage_excl.where((F.col("scope") == "node") & ~F.col("is_legacy_name")).select(
        *LOG_KEY, F.col("target").alias("host"), F.lit(0).alias("a"), F.lit(1).alias("s")
    )
    both = app.unionByName(stage).where(F.col("host").isNotNull())
    return both.groupBy("host").agg(
        F.sum("a").cast("bigint").alias("app_exclusions"),
        F.sum("s").cast("bigint").alias("stage_exclusions"),
        F.count_distinct(F.struct(*LOG_KEY)).alias("logs"),
    )


def unschedulable_waits(task_sets: DataFrame, events: DataFrame) -> DataFrame:
    """How long each unschedulable task set waited, from its events' arrival times."""
    arrivals = events.select(*LOG_KEY, "seq", "arrival_ts").alias("e")
    t = task_sets.alias("t")
    cond = key_equal(t, arrivals) & (F.col("t.seq") == F.col("e.seq"))
    rows = t.join(arrivals, cond, "left").select("t.*", F.col("e.arrival_ts").alias("arrival_ts"))
    w = Window.partitionBy(*LOG_KEY, "stage_id", "stage_attempt_id").orderBy("seq")
    nxt = rows.select(
        *LOG_KEY,
        "stage_id",
        "stage_attempt_id",
        "action",
        "seq",
        "arrival_ts",
        F.lead("action").over(w).alias("next_action"),
        F.lead("seq").over(w).alias("next_seq"),
        F.lead("arrival_ts").over(w).alias("next_arrival"),
    )
    added = nxt.where(F.col("action") == "added")
    paired = F.col("next_action") == "removed"
    return added.select(
        *LOG_KEY,
        "stage_id",
        "stage_attempt_id",
        F.col("seq").alias("added_seq"),
        F.when(paired, F.col("next_seq")).alias("removed_seq"),
        F.when(paired, millis_between(F.col("arrival_ts"), F.col("next_arrival"))).alias("wait_ms"),
    )


def approx_distinct_hosts_per_day(executors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct executor hosts added per UTC day (HyperLogLog++), with exact additions."""
    added = executors.where(
        (F.col("action") == "added") & F.col("event_time").isNotNull() & F.col("host").isNotNull()
    )
    return added.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts_estimate"),
        F.count(F.lit(1)).alias("added"),
    )
