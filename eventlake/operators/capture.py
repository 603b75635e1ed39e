"""Operators over captured listener events: the steps between capture and segmentation.

A *log* is the events of one ``(run_id, app_id, attempt_id)``; a null attempt
id equals a null attempt id, which is how ``groupBy`` and ``eqNullSafe`` treat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import judge_payloads
from eventlake.schemas import LOG_KEY

EVENT_COLUMNS = ["run_id", "app_id", "attempt_id", "seq", "arrival_ts", "event_type", "payload"]

SCHEDULER = "org.apache.spark.scheduler."
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"

# The six listener kinds the mirror never writes, by wire name.
DROPPED_KINDS = [
    "SparkListenerTaskStart",
    "SparkListenerTaskGettingResult",
    "SparkListenerTaskEnd",
    "SparkListenerJobEnd",
    "SparkListenerExecutorMetricsUpdate",
    "org.apache.spark.scheduler.SparkListenerSpeculativeTaskSubmitted",
]


def key_equal(left: DataFrame, right: DataFrame, key: list[str] = LOG_KEY) -> Column:
    """Join condition on a log key with null equal to null."""
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def copy_order() -> list[Column]:
    """What the copies of an event are ordered by: arrival, payload, then event type, each with nulls last."""
    columns = []
    for name, short in (("arrival_ts", "a"), ("payload", "p"), ("event_type", "e")):
        columns += [F.col(name).isNull().alias(f"{short}_null"), F.col(name).alias(short)]
    return columns


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (log, seq): the first copy by arrival (nulls last), then payload,
    then event type, each in code-point order with nulls last; ``copies`` counts
    every input row of the key.

    ``min`` over a struct is a partial aggregate, so repeated deliveries are
    collapsed on the map side before the shuffle.
    """
    order = F.struct(*copy_order())
    kept = events.groupBy(*LOG_KEY, "seq").agg(F.min(order).alias("k"), F.count(F.lit(1)).alias("copies"))
    return kept.select(
        *LOG_KEY,
        "seq",
        F.col("k.a").alias("arrival_ts"),
        F.col("k.e").alias("event_type"),
        F.col("k.p").alias("payload"),
        "copies",
    )


def with_bad_reason(events: DataFrame) -> DataFrame:
    """Every row with ``reason``: null for a good payload, else why it is bad. Rows that have one are taken as judged."""
    if "reason" in events.columns:
        return events
    return judge_payloads(events).drop("event_name")


def split_bad_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows and bad rows (with their reason), so one bad event never stops the rest."""
    judged = with_bad_reason(events)
    good = judged.where(F.col("reason").isNull()).drop("reason")
    bad = judged.where(F.col("reason").isNotNull())
    return good, bad


def filter_event_types(events: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Drop the kinds the mirror never writes; null and unknown kinds pass."""
    kinds = DROPPED_KINDS if drop is None else drop
    et = F.col("event_type")
    return events.where(et.isNull() | ~et.isin(*kinds))


def log_ends(events: DataFrame) -> DataFrame:
    """Each log's first ApplicationEnd seq, one row per log that has one."""
    return (
        events.where(F.col("event_type") == APPLICATION_END)
        .groupBy(*LOG_KEY)
        .agg(F.min("seq").alias("end_seq"))
    )


def close_at_application_end(events: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Keep each log up to and including its first ApplicationEnd; flag ``is_complete``.

    ``ends`` are the ``log_ends`` of the events, if they are known already.

    The per-log end is a small partial aggregate joined back on the log key;
    Spark picks a broadcast or a sort-merge join from its measured size.
    """
    ends = log_ends(events) if ends is None else ends
    joined = events.alias("e").join(ends.alias("x"), key_equal(events.alias("e"), ends.alias("x")), "left")
    kept = joined.where(F.col("x.end_seq").isNull() | (F.col("e.seq") <= F.col("x.end_seq")))
    return kept.select(
        *[F.col(f"e.{c}") for c in events.columns], F.col("x.end_seq").isNotNull().alias("is_complete")
    )


def start_event_payload(app_name: Column, app_id: Column, start_ts: Column, user: Column, attempt_id: Column) -> Column:
    """The JSON line of a rebuilt ApplicationStart event: ``Event`` first, no spaces,
    null members left out, non-ASCII text kept as it is."""
    return F.to_json(
        F.struct(
            F.lit(APPLICATION_START).alias("Event"),
            app_name.alias("App Name"),
            app_id.alias("App ID"),
            F.unix_millis(start_ts).alias("Timestamp"),
            user.alias("User"),
            attempt_id.alias("App Attempt ID"),
        )
    )


def start_events(app_runs: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One rebuilt start event per distinct run of ``app_runs`` (at seq 0), limited
    to runs that have captured events when ``events`` is given."""
    runs = app_runs.dropDuplicates(["run_id"])
    if events is not None:
        runs = runs.join(events.select("run_id").distinct(), "run_id", "left_semi")
    return runs.select(
        "run_id",
        "app_id",
        "attempt_id",
        F.lit(0).cast("bigint").alias("seq"),
        F.col("start_ts").alias("arrival_ts"),
        F.lit(APPLICATION_START).alias("event_type"),
        start_event_payload(F.col("app_name"), F.col("app_id"), F.col("start_ts"), F.col("spark_user"), F.col("attempt_id")).alias(
            "payload"
        ),
    )


def with_start_event(events: DataFrame, app_runs: DataFrame) -> DataFrame:
    """Prepend a start event rebuilt from each run's identity; a real one is kept too."""
    starts = start_events(app_runs, events)
    return events.select(*EVENT_COLUMNS).unionByName(starts)


def encode_application_starts(starts: DataFrame) -> DataFrame:
    """Turn rows of typed application start events back into JSON log lines.

    Input columns: log key, ``seq``, ``app_name``, ``reported_app_id``,
    ``event_time``, ``spark_user``, ``reported_attempt_id``.
    """
    return starts.select(
        *LOG_KEY,
        "seq",
        start_event_payload(
            F.col("app_name"),
            F.col("reported_app_id"),
            F.col("event_time"),
            F.col("spark_user"),
            F.col("reported_attempt_id"),
        ).alias("payload"),
    )
