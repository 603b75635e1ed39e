"""Task-level reports from task end events: skew within stages, and how busy executors were.

The mirror never writes task events, but they are captured, and they alone tell
which task of a stage was slow and where it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import STRICT, variant_string
from eventlake.functions.medians import median, with_ranks
from eventlake.operators.capture import key_equal
from eventlake.operators.stages import millis_between
from eventlake.operators.typed import named
from eventlake.schemas import LOG_KEY

TASK_END = (
    "`Stage ID` int, `Stage Attempt ID` int, `Task End Reason` struct<`Reason`: variant>, "
    "`Task Info` struct<`Task ID`: bigint, `Executor ID`: variant, `Host`: variant>, "
    "`Task Metrics` struct<`Executor Run Time`: bigint>"
)
STAGE = [*LOG_KEY, "stage_id", "stage_attempt_id"]


def task_ends(events: DataFrame) -> DataFrame:
    """Typed table of task ends: stage attempt, task, outcome, executor, host and run time.

    Rows without whole numbers for the stage, its attempt and the task are left out.
    """
    ended = named(events, ["SparkListenerTaskEnd"])
    j = F.col("j")
    rows = ended.select(*LOG_KEY, "seq", F.from_json("payload", TASK_END, STRICT).alias("j")).select(
        *LOG_KEY,
        "seq",
        j["Stage ID"].alias("stage_id"),
        j["Stage Attempt ID"].alias("stage_attempt_id"),
        j["Task Info"]["Task ID"].alias("task_id"),
        variant_string(j["Task End Reason"]["Reason"]).alias("reason"),
        variant_string(j["Task Info"]["Executor ID"]).alias("executor_id"),
        variant_string(j["Task Info"]["Host"]).alias("host"),
        j["Task Metrics"]["Executor Run Time"].alias("run_ms"),
    )
    return rows.where(F.col("stage_id").isNotNull() & F.col("stage_attempt_id").isNotNull() & F.col("task_id").isNotNull())


def first_ends(tasks: DataFrame) -> DataFrame:
    """One row for each task of a stage attempt: the one with the smallest seq."""
    first = tasks.groupBy(*STAGE, "task_id").agg(F.min(F.struct("seq", "executor_id", "host", "run_ms")).alias("f"))
    return first.select(*STAGE, "task_id", "f.*")


def stage_task_skew(tasks: DataFrame, durations: DataFrame) -> DataFrame:
    """Per stage attempt: number and run times of its successful tasks, their exact median, and the slowest task.

    Tasks are first counted by run time. What is sorted of a stage, however many
    tasks it has, is its distinct run times.
    """
    done = first_ends(tasks.where((F.col("reason") == "Success") & F.col("run_ms").isNotNull()))
    counted = done.groupBy(*STAGE, "run_ms").agg(F.count("*").alias("n"), F.min(F.struct("task_id", "executor_id", "host")).alias("first"))
    per_stage = with_ranks(counted, STAGE, "run_ms", "n").groupBy(*STAGE).agg(
        F.sum("n").alias("tasks"),
        F.sum(F.col("n") * F.col("run_ms")).alias("total_ms"),
        median("run_ms").alias("median_ms"),
        F.max("run_ms").alias("max_ms"),
        F.max_by("first", "run_ms").alias("slowest"),
    )
    names = durations.select(*STAGE, "stage_name")
    return per_stage.join(names, key_equal(per_stage, names, STAGE), "left").select(
        *[per_stage[k] for k in STAGE],
        "stage_name",
        "tasks",
        "total_ms",
        "median_ms",
        "max_ms",
        F.col("slowest.task_id").alias("slowest_task_id"),
        F.col("slowest.executor_id").alias("slowest_executor_id"),
        F.col("slowest.host").alias("slowest_host"),
        F.when(F.col("median_ms") > 0, F.col("max_ms") / F.col("median_ms")).alias("skew"),
    )


def executor_utilization(lifetimes: DataFrame, ends: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per executor: the core time it held until it or its log ended, and the time its tasks ran."""
    live = lifetimes.where(F.col("added_time").isNotNull())
    held = live.join(ends, key_equal(live, ends), "left").select(
        *[live[k] for k in LOG_KEY], "executor_id", "host", "total_cores",
        millis_between(F.col("added_time"), F.coalesce("removed_time", "log_end")).alias("held_ms"),
    )
    executor = [*LOG_KEY, "executor_id"]
    busy = first_ends(tasks).where(F.col("executor_id").isNotNull()).groupBy(*executor).agg(
        F.count("*").alias("tasks"), F.sum(F.coalesce("run_ms", F.lit(0))).alias("busy_ms")
    )
    core_ms = F.coalesce("total_cores", F.lit(0)) * F.greatest(F.coalesce("held_ms", F.lit(0)), F.lit(0))
    joined = held.join(busy, key_equal(held, busy, executor), "left").select(
        *[held[k] for k in executor], "host", "total_cores", core_ms.cast("long").alias("core_ms"),
        F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"), F.coalesce("busy_ms", F.lit(0)).cast("long").alias("busy_ms"),
    )
    return joined.withColumn("utilization", F.when(F.col("core_ms") != 0, F.col("busy_ms") / F.col("core_ms")))
