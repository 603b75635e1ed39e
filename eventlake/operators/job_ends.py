"""Job end events that a stored log lacks, derived from the completions of the job's stages.

A history server shows a job without an end as running for ever. Of each log
only job starts, job ends and stage completions are parsed, and reduced to a
few numbers before jobs and stages meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.json import STRICT, variant_string, variant_whole_number
from eventlake.operators.stored import path_parts

JOB_START, JOB_END, STAGE_COMPLETED = "SparkListenerJobStart", "SparkListenerJobEnd", "SparkListenerStageCompleted"
JOB = ["log_dir", "job_id"]
# Lines keep their order when their numbers are multiplied by this; inserted lines take the numbers
# between. It exceeds the number of jobs that one stage completion can end.
SPACING = 1 << 24


def _members(rows: DataFrame, event: str, ddl: str) -> DataFrame:
    named = rows.where(F.col("event_type") == event)
    return named.select(path_parts(F.col("file_path"))["log_dir"].alias("log_dir"), "run_id", "seq", "is_complete", F.from_json("payload", ddl, STRICT).alias("j"))


def job_results(rows: DataFrame) -> DataFrame:
    """One row per job that a stored log starts: ``result``, ``end_time``, and ``decided_at``, the seq of the line that tells.

    ``present``: the log has the job's end. Otherwise the job ``succeeded`` when its last stage, the one with
    the largest id, first completed without a failure. If that never happened and the log is complete, it
    ``failed`` at the last completion with a failure that no later attempt of the same stage made good.
    The rest is ``unknown``. Only events after the job's first start count.
    """
    j = F.col("j")
    started = _members(rows, JOB_START, "`Job ID` variant, `Stage IDs` array<int>").select(
        "log_dir", "run_id", "is_complete", "seq", variant_whole_number(j["Job ID"]).cast("int").alias("job_id"), j["Stage IDs"].alias("stages")
    )
    jobs = started.where(F.col("job_id").isNotNull()).groupBy(*JOB).agg(
        F.min(F.struct("seq", "run_id", "is_complete", "stages")).alias("s")
    ).select(*JOB, F.col("s.seq").alias("start"), "s.run_id", "s.is_complete", "s.stages")

    millis = variant_whole_number(j["Completion Time"]).alias("ms")
    ends = _members(rows, JOB_END, "`Job ID` variant, `Completion Time` variant").select(
        "log_dir", variant_whole_number(j["Job ID"]).cast("int").alias("job_id"), "seq", millis
    )
    present = jobs.select(*JOB, "start").join(ends, JOB).where(F.col("seq") > F.col("start")).groupBy(*JOB).agg(F.min(F.struct("seq", "ms")).alias("present"))

    info = F.col("j")["Stage Info"]
    completed = _members(rows, STAGE_COMPLETED, "`Stage Info` struct<`Stage ID`: int, `Completion Time`: variant, `Failure Reason`: variant>").select(
        "log_dir", info["Stage ID"].alias("stage_id"), "seq",
        variant_whole_number(info["Completion Time"]).alias("ms"), variant_string(info["Failure Reason"]).isNotNull().alias("failed"),
    )
    # The next success of a job's last stage: jobs and successes of a stage in one pass from its end backwards.
    last_stage = jobs.select("log_dir", F.array_max("stages").alias("stage_id"), F.col("start").alias("seq"), "job_id", F.lit(None).cast("struct<seq:bigint,ms:bigint>").alias("success"))
    successes = completed.where(~F.col("failed")).select("log_dir", "stage_id", "seq", F.lit(None).cast("int").alias("job_id"), F.struct("seq", "ms").alias("success"))
    backwards = Window.partitionBy("log_dir", "stage_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    succeeded = last_stage.unionByName(successes).where(F.col("stage_id").isNotNull()).withColumn("succeeded", F.last("success", ignorenulls=True).over(backwards))
    succeeded = succeeded.where(F.col("job_id").isNotNull()).select(*JOB, "succeeded")

    final = completed.groupBy("log_dir", "stage_id").agg(F.max(F.struct("seq", "ms", "failed")).alias("final"))
    of_jobs = jobs.select(*JOB, "start", F.explode("stages").alias("stage_id")).join(final.where("final.failed"), ["log_dir", "stage_id"])
    failed = of_jobs.where(F.col("final.seq") > F.col("start")).groupBy(*JOB).agg(F.max(F.struct("final.seq", "final.ms")).alias("failed"))

    known = jobs.join(present, JOB, "left").join(succeeded, JOB, "left").join(failed, JOB, "left")
    result = (
        F.when(F.col("present").isNotNull(), "present")
        .when(F.col("succeeded").isNotNull(), "succeeded")
        .when(F.col("is_complete") & F.col("failed").isNotNull(), "failed")
        .otherwise("unknown")
    )
    decided = F.when(F.col("result") != "unknown", F.coalesce("present", "succeeded", "failed"))
    return known.withColumn("result", result).select(
        "log_dir", "run_id", "job_id", "result", F.timestamp_millis(decided["ms"]).alias("end_time"), decided["seq"].alias("decided_at")
    )


def with_job_ends(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Stored rows with an end event for each job that ``succeeded`` or ``failed``, right after the line that tells.

    ``seq`` gives the new order; it isn't consecutive.
    """
    outcome = F.when(F.col("result") == "succeeded", F.struct(F.lit("JobSucceeded").alias("Result"), F.lit(None).cast("struct<Message:string,`Stack Trace`:array<string>>").alias("Exception"))).otherwise(
        F.struct(
            F.lit("JobFailed").alias("Result"),
            F.struct(F.lit("Job aborted due to stage failure").alias("Message"), F.array().cast("array<string>").alias("Stack Trace")).alias("Exception"),
        )
    )
    event = F.to_json(F.struct(F.lit(JOB_END).alias("Event"), F.col("job_id").alias("Job ID"), F.unix_millis("end_time").alias("Completion Time"), outcome.alias("Job Result")))
    order = Window.partitionBy("log_dir", "decided_at").orderBy("job_id")
    missing = results.where(F.col("result").isin("succeeded", "failed")).select(
        "log_dir", F.col("decided_at").alias("seq"), F.row_number().over(order).alias("after"), event.alias("new_line")
    )
    placed = rows.withColumn("log_dir", path_parts(F.col("file_path"))["log_dir"])
    told = placed.drop("payload", "event_type").join(missing, ["log_dir", "seq"])
    inserted = told.withColumns({"seq": F.col("seq") * SPACING + F.col("after"), "payload": F.col("new_line"), "event_type": F.lit(JOB_END)})
    return placed.withColumn("seq", F.col("seq") * SPACING).unionByName(inserted.drop("after", "new_line"))
