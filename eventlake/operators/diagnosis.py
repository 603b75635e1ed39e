"""Why runs failed, and which runs of a recurring application slowed down."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.medians import RunningMedian
from eventlake.operators.capture import key_equal
from eventlake.schemas import LOG_KEY
from eventlake.tasks import ship_by_value

ship_by_value(__name__)


def failed_runs(summary: DataFrame, open_logs: DataFrame) -> DataFrame:
    """Runs (``LOG_KEY, app_name, exit_code, outcome``) that exited with an error, or whose log went silent without an end."""
    stale = open_logs.where(F.col("stale")).select(*LOG_KEY, "stale")
    marked = summary.join(stale, key_equal(summary, stale), "left").select(*[summary[c] for c in [*LOG_KEY, "app_name", "exit_code", "is_complete"]], "stale")
    outcome = F.when(F.col("exit_code") != 0, "error_exit").when(~F.col("is_complete") & F.col("stale"), "vanished")
    return marked.select(*LOG_KEY, "app_name", "exit_code", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def unrecovered_stages(stages: DataFrame) -> DataFrame:
    """Per log: how many stages failed in their last attempt, and the latest of these failures as ``cause``."""
    ended = stages.where((F.col("action") == "completed") & F.col("stage_id").isNotNull() & F.col("stage_attempt_id").isNotNull())
    last = ended.groupBy(*LOG_KEY, "stage_id").agg(
        F.max(F.struct("stage_attempt_id", "seq", "failure_reason", "submission_time", "completion_time")).alias("last")
    )
    failed = last.where(F.col("last.failure_reason").isNotNull())
    cause = F.struct("last.seq", "stage_id", "last.stage_attempt_id", "last.failure_reason", "last.submission_time", "last.completion_time")
    return failed.groupBy(*LOG_KEY).agg(F.count("*").alias("unrecovered_stages"), F.max(cause).alias("cause"))


def failed_run_diagnosis(summary: DataFrame, open_logs: DataFrame, stages: DataFrame, executors: DataFrame) -> DataFrame:
    """Per failed run: the stage failure that it never recovered from, and the executors lost while that stage ran."""
    failed, causes = failed_runs(summary, open_logs), unrecovered_stages(stages)
    lost = executors.where((F.col("action") == "removed") & F.col("executor_id").isNotNull()).select(*LOG_KEY, "executor_id", "event_time")
    # A log has one cause, so a loss is compared with one stretch of time.
    within = lost["event_time"].between(causes["cause"]["submission_time"], causes["cause"]["completion_time"])
    losses = lost.join(causes, key_equal(lost, causes) & within).groupBy(*[lost[k] for k in LOG_KEY]).agg(F.count_distinct("executor_id").alias("lost"))
    explained = failed.join(causes, key_equal(failed, causes), "left").select(*[failed[c] for c in failed.columns], "unrecovered_stages", "cause")
    return explained.join(losses, key_equal(explained, losses), "left").select(
        explained["run_id"],
        "app_name",
        "outcome",
        "exit_code",
        F.coalesce("unrecovered_stages", F.lit(0)).cast("long").alias("unrecovered_stages"),
        F.col("cause.stage_id").alias("cause_stage_id"),
        F.col("cause.stage_attempt_id").alias("cause_attempt"),
        F.col("cause.failure_reason").alias("cause_reason"),
        F.when(F.col("cause").isNotNull(), F.coalesce("lost", F.lit(0))).cast("long").alias("lost_executors"),
    )


def run_regressions(summary: DataFrame, usage: DataFrame) -> DataFrame:
    """Every successful run beside the medians of all earlier runs of the same application name.

    An application's runs go through one task in order of their start, three
    numbers each; the medians grow with them, so a run costs the logarithm of those before it.
    ``usage`` has the ``input_bytes`` of each log.
    """
    good = summary.where(F.col("is_complete") & F.coalesce(F.col("exit_code") == 0, F.lit(True)))
    runs = good.join(usage.select(*LOG_KEY, "input_bytes"), key_equal(good, usage), "left").select(
        good["run_id"], "app_name", F.unix_micros("start_ts").alias("start_us"), "duration_ms", F.coalesce("input_bytes", F.lit(0)).cast("long").alias("input_bytes")
    )

    def compare(app: pd.DataFrame) -> pd.DataFrame:
        app = app.sort_values(["start_us", "run_id"], kind="stable")
        duration, size = RunningMedian(), RunningMedian()
        before = []
        for d, b in zip(app["duration_ms"].tolist(), app["input_bytes"].tolist()):
            before.append((duration.value(), size.value()))
            duration.add(d)
            size.add(b)
        usual = pd.DataFrame(before, columns=["usual_duration_ms", "usual_input_bytes"], index=app.index, dtype=object)
        return app.assign(earlier_runs=range(len(app)), **usual)

    compared = runs.groupBy("app_name").applyInPandas(
        compare, "run_id string, app_name string, start_us long, duration_ms long, input_bytes long, earlier_runs long, "
        "usual_duration_ms double, usual_input_bytes double",
    )
    ratio = lambda value, usual: F.when(F.col(usual) > 0, F.col(value) / F.col(usual))
    return compared.select(
        "run_id", "app_name", F.timestamp_micros("start_us").alias("start_ts"), "earlier_runs",
        "duration_ms", "usual_duration_ms", ratio("duration_ms", "usual_duration_ms").alias("duration_ratio"),
        "input_bytes", "usual_input_bytes", ratio("input_bytes", "usual_input_bytes").alias("input_ratio"),
    )
