"""Stage analytics over the typed stage table: durations, outcomes, retries, failures, metrics.

Stage completions are chosen per stage attempt with a ``min`` over a struct led
by ``seq``, a partial aggregate, so a re-delivered or repeated completion is
resolved on the map side before the shuffle by the log key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.capture import key_equal
from eventlake.schemas import LOG_KEY

EXECUTOR_RUN_TIME = "internal.metrics.executorRunTime"
WHOLE_NUMBER = r"\A-?\d+\z"
ATTEMPT = ["stage_id", "stage_attempt_id"]
HOUR_MS = 3_600_000

# Accumulables summarized per application log, by output column.
SHUFFLE_SPILL_METRICS = {
    "shuffle_write_bytes": "internal.metrics.shuffle.write.bytesWritten",
    "shuffle_records_read": "internal.metrics.shuffle.read.recordsRead",
    "memory_spilled_bytes": "internal.metrics.memoryBytesSpilled",
    "disk_spilled_bytes": "internal.metrics.diskBytesSpilled",
    "input_bytes": "internal.metrics.input.bytesRead",
}


def whole_number(text: Column) -> Column:
    """Text of an optional minus sign and digits as a long; null for anything else or overflow."""
    return F.when(F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False)), text.try_cast("bigint"))


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from one timestamp to another; null when either is null."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1000).cast("bigint")


def first_completions(stages: DataFrame) -> DataFrame:
    """One completed row per (log, stage_id, stage_attempt_id): the one with the smallest seq."""
    done = stages.where(
        (F.col("action") == "completed") & F.col("stage_id").isNotNull() & F.col("stage_attempt_id").isNotNull()
    )
    cols = [c for c in done.columns if c not in (*LOG_KEY, "stage_id", "stage_attempt_id", "seq", "action")]
    first = done.groupBy(*LOG_KEY, "stage_id", "stage_attempt_id").agg(
        F.min(F.struct("seq", *cols)).alias("f")
    )
    return first.select(*LOG_KEY, "stage_id", "stage_attempt_id", "f.*")


def stage_durations(stages: DataFrame) -> DataFrame:
    """One row per completed stage attempt: name, tasks, duration, outcome and executor run time."""
    first = first_completions(stages)
    run_time = F.filter("accumulables", lambda a: a["name"] == F.lit(EXECUTOR_RUN_TIME))
    return first.select(
        *LOG_KEY,
        "stage_id",
        "stage_attempt_id",
        "stage_name",
        "num_tasks",
        millis_between(F.col("submission_time"), F.col("completion_time")).alias("duration_ms"),
        F.col("failure_reason").isNotNull().alias("failed"),
        whole_number(F.get(run_time, 0)["value"]).alias("executor_run_time_ms"),
    )


def slowest_stages(durations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest stage attempts, ranked from 1.

    ``orderBy(...).limit(n)`` runs as a top-n on every map task, so only ``n``
    rows per task reach the final ranking.
    """
    order = [
        F.desc("duration_ms"),
        F.asc_nulls_first("run_id"),
        F.asc_nulls_first("app_id"),
        F.asc_nulls_first("attempt_id"),
        F.asc("stage_id"),
        F.asc("stage_attempt_id"),
    ]
    top = durations.where(F.col("duration_ms").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", *LOG_KEY, "stage_id", "stage_attempt_id", "stage_name", "duration_ms"
    )


def without_numbers(reason: Column) -> Column:
    """A reason with digit runs as ``#`` and outer white space removed."""
    return F.regexp_replace(F.regexp_replace(reason, r"[0-9]+", "#"), r"\A\s+|\s+\z", "")


def reason_head(reason: Column) -> Column:
    """The first line of a reason, without its numbers."""
    return without_numbers(F.regexp_extract(reason, r"\A([^\r\n]*)", 1))


def stage_failure_reasons(stages: DataFrame) -> DataFrame:
    """Failed stage attempts grouped by the normalized first line of their reason."""
    failed = first_completions(stages).where(F.col("failure_reason").isNotNull())
    return failed.groupBy(reason_head(F.col("failure_reason")).alias("reason_head")).agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_distinct(F.struct(*LOG_KEY)).alias("logs"),
        F.min("run_id").alias("example_run_id"),
    )


def stage_retries(stages: DataFrame) -> DataFrame:
    """Stages with more than one attempt: attempts, the first attempt's failure, final success.

    Two partial aggregates: per stage attempt, then per stage.
    """
    rows = stages.where(F.col("stage_id").isNotNull() & F.col("stage_attempt_id").isNotNull())
    completed = F.col("action") == "completed"
    per_attempt = rows.groupBy(*LOG_KEY, "stage_id", "stage_attempt_id").agg(
        F.min(F.when(completed, F.struct("seq", "failure_reason"))).alias("first_done"),
        F.coalesce(F.max(completed & F.col("failure_reason").isNull()), F.lit(False)).alias("succeeded"),
    )
    per_stage = per_attempt.groupBy(*LOG_KEY, "stage_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min(F.struct("stage_attempt_id", "first_done")).alias("first"),
        F.max(F.struct("stage_attempt_id", "succeeded")).alias("last"),
    )
    return per_stage.where(F.col("attempts") > 1).select(
        *LOG_KEY,
        "stage_id",
        "attempts",
        F.col("first.first_done.failure_reason").alias("first_failure_reason"),
        F.col("last.succeeded").alias("final_succeeded"),
    )


def stage_outcomes_per_app(stages: DataFrame, ends: DataFrame) -> DataFrame:
    """Per log: completed stages that succeeded and failed, and their total time.

    ``ends`` holds each log's first application end ``end_seq``; completions
    after it are not counted.
    """
    done = stages.where(F.col("action") == "completed").alias("s")
    e = ends.alias("x")
    kept = done.join(e, key_equal(done, e), "left").where(
        F.col("x.end_seq").isNull() | (F.col("s.seq") <= F.col("x.end_seq"))
    )
    dur = millis_between(F.col("s.submission_time"), F.col("s.completion_time"))
    return kept.groupBy(*[F.col(f"s.{k}").alias(k) for k in LOG_KEY]).agg(
        F.count(F.when(F.col("s.failure_reason").isNull(), 1)).alias("stages_succeeded"),
        F.count(F.when(F.col("s.failure_reason").isNotNull(), 1)).alias("stages_failed"),
        F.coalesce(F.sum(dur), F.lit(0)).cast("bigint").alias("total_stage_ms"),
    )


def stage_accumulable_totals(stages: DataFrame, every_log: bool = False) -> DataFrame:
    """Per log and accumulable name: total of its whole-number values over completed stage attempts.

    With ``every_log``, also rows whose name or total is null, so that each log with a completed stage attempt is there.
    """
    first = first_completions(stages)
    explode = F.explode_outer if every_log else F.explode
    acc = first.select(
        *LOG_KEY, "stage_id", "stage_attempt_id", explode("accumulables").alias("a")
    ).select(*LOG_KEY, "stage_id", "stage_attempt_id", F.col("a.name").alias("name"), whole_number(F.col("a.value")).alias("v"))
    counted = acc if every_log else acc.where(F.col("name").isNotNull() & F.col("v").isNotNull())
    return counted.groupBy(*LOG_KEY, "name").agg(
        F.sum("v").cast("bigint").alias("total"),
        F.count_distinct("stage_id", "stage_attempt_id").alias("stage_attempts"),
    )


def shuffle_spill_per_app(stages: DataFrame) -> DataFrame:
    """Per log with a completed stage attempt: shuffle, spill and input totals."""
    # Only these metrics go with a stage attempt when its first completion is looked for.
    metrics = F.filter("accumulables", lambda a: a["name"].isin(*SHUFFLE_SPILL_METRICS.values()))
    totals = stage_accumulable_totals(stages.select(*LOG_KEY, "seq", "action", *ATTEMPT, metrics.alias("accumulables")), every_log=True)
    total = lambda metric: F.coalesce(F.sum(F.when(F.col("name") == metric, F.col("total"))), F.lit(0)).cast("bigint")
    out = totals.groupBy(*LOG_KEY).agg(*[total(metric).alias(out) for out, metric in SHUFFLE_SPILL_METRICS.items()])
    return out.withColumn("spilled", (F.col("memory_spilled_bytes") > 0) | (F.col("disk_spilled_bytes") > 0))


def approx_stage_duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed stage durations per stage name.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is one partial aggregate; each answer is a duration that occurs in
    the group, with rank error at most ``1 / accuracy`` of the group size.
    """
    timed = durations.where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("stage_name").agg(F.count(F.lit(1)).alias("attempts"), q.alias("q")).select(
        "stage_name",
        "attempts",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def stage_duration_outliers(durations: DataFrame, k: float = 5.0) -> DataFrame:
    """Stage attempts longer than their stage name's median by more than ``k`` median absolute deviations.

    The exact median is Spark's ``percentile`` aggregate, which keeps one
    count per distinct duration of a group rather than every row.
    """
    timed = durations.where(F.col("duration_ms").isNotNull())
    med = timed.groupBy("stage_name").agg(F.percentile("duration_ms", 0.5).alias("median_ms"))
    names = [timed["stage_name"].eqNullSafe(med["stage_name"])]
    with_med = timed.join(med, names).select(timed["*"], med["median_ms"])
    dev = with_med.withColumn("dev", F.abs(F.col("duration_ms") - F.col("median_ms")))
    mad = dev.groupBy("stage_name").agg(F.percentile("dev", 0.5).alias("mad_ms"))
    j = dev.join(mad, [dev["stage_name"].eqNullSafe(mad["stage_name"])]).select(dev["*"], mad["mad_ms"])
    out = j.where((F.col("mad_ms") > 0) & (F.col("duration_ms") > F.col("median_ms") + F.lit(k) * F.col("mad_ms")))
    return out.select(
        *LOG_KEY, "stage_id", "stage_attempt_id", "stage_name", "duration_ms",
        F.col("median_ms").cast("double").alias("median_ms"), F.col("mad_ms").cast("double").alias("mad_ms"),
    )


def overdue_stages(stages: DataFrame, last_arrivals: DataFrame, limit_ms: int = HOUR_MS) -> DataFrame:
    """Stage attempts that took longer than ``limit_ms``, or have been running for longer.

    A running attempt is timed until the last arrival of any event of its log
    (``last_arrivals``: log key, ``last_arrival``).
    """
    known = stages.where(F.col("stage_id").isNotNull() & F.col("stage_attempt_id").isNotNull())
    attempts = known.groupBy(*LOG_KEY, *ATTEMPT).agg(
        F.min(F.struct("seq", "stage_name"))["stage_name"].alias("stage_name"),
        F.min("submission_time").alias("submission_time"),
        F.min("completion_time").alias("completion_time"),
    )
    elapsed = millis_between(F.col("submission_time"), F.coalesce("completion_time", "last_arrival"))
    timed = attempts.join(last_arrivals, key_equal(attempts, last_arrivals), "left").select(
        *[attempts[k] for k in LOG_KEY], *ATTEMPT, "stage_name", "submission_time", "completion_time", elapsed.alias("elapsed_ms")
    )
    return timed.where(F.col("elapsed_ms") > limit_ms)
