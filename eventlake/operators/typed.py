"""Typed tables, one per family of listener events.

Each table filters on the payload's own ``Event`` member (not the
``event_type`` column), parses only those payloads with a declared schema and
selects typed columns. The input is any event table with the log key, ``seq``
and ``payload`` (normally the deduplicated captured events); ``classify`` adds
the ``event_name`` column once so that many tables can share it.

A missing field or one of the wrong JSON type gives null: numbers come from
typed fields (from_json refuses text there) and strings from VARIANT fields
that hold a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.functions.json import STRICT, judge_payloads, variant_string, variant_whole_number
from eventlake.schemas import LOG_KEY

SCHEDULER = "org.apache.spark.scheduler."
SQL_UI = "org.apache.spark.sql.execution.ui."
REDACTED = "*********(redacted)"
# Spark's default spark.redaction.regex, matched anywhere in a key or value.
SECRET_PATTERN = r"(?i)secret|password|token|access[.]?key"

KEY_COLS = [*LOG_KEY, "seq"]


def classify(events: DataFrame) -> DataFrame:
    """Add ``event_name``: the Event member of a well-formed payload, else null."""
    if "event_name" in events.columns:
        return events
    return judge_payloads(events).drop("reason")


def may_be_named(names: list[str]) -> Column:
    """False for a payload that holds none of the names, not even escaped."""
    may_be = F.col("payload").contains("\\u")
    for name in names:
        may_be = may_be | F.col("payload").contains(name)
    return may_be


def named(events: DataFrame, names: list[str]) -> DataFrame:
    """The classified events of the given names.

    A payload that can't have one of them is put aside before it is parsed.
    """
    return classify(events).where(may_be_named(names) & F.col("event_name").isin(*names))


def _parsed(events: DataFrame, names: list[str], ddl: str) -> DataFrame:
    return named(events, names).select(
        *KEY_COLS, "event_name", "payload", F.from_json("payload", ddl, STRICT).alias("j")
    )


def _s(c: Column) -> Column:
    return variant_string(c)


def _ts(c: Column) -> Column:
    return F.timestamp_millis(c)


def application_events(events: DataFrame) -> DataFrame:
    """Application start and end: action, time, name, user, reported ids, exit code."""
    start = "SparkListenerApplicationStart"
    end = "SparkListenerApplicationEnd"
    ddl = S.APPLICATION_START + ", `ExitCode` int"
    p = _parsed(events, [start, end], ddl)
    is_start = F.col("event_name") == start
    j = F.col("j")
    return p.select(
        *KEY_COLS,
        F.when(is_start, "start").otherwise("end").alias("action"),
        _ts(j["Timestamp"]).alias("event_time"),
        F.when(is_start, _s(j["App Name"])).alias("app_name"),
        F.when(is_start, _s(j["App ID"])).alias("reported_app_id"),
        F.when(is_start, _s(j["User"])).alias("spark_user"),
        F.when(is_start, _s(j["App Attempt ID"])).alias("reported_attempt_id"),
        F.when(~is_start, j["ExitCode"]).alias("exit_code"),
    )


def job_starts(events: DataFrame) -> DataFrame:
    """One row per stage a job start lists (stage_pos 0 and null stage columns for none)."""
    p = _parsed(events, ["SparkListenerJobStart"], S.JOB_START)
    j = F.col("j")
    exploded = p.select(
        *KEY_COLS,
        j["Job ID"].alias("job_id"),
        _ts(j["Submission Time"]).alias("submission_time"),
        variant_whole_number(j["Properties"]["spark.sql.execution.id"]).alias("sql_execution_id_num"),
        _s(j["Properties"]["spark.sql.execution.id"]).alias("sql_execution_id_text"),
        F.size(j["Stage IDs"]).alias("stage_count_raw"),
        j["Stage IDs"].isNull().alias("no_stage_ids"),
        F.posexplode_outer(j["Stage Infos"]).alias("pos", "si"),
    )
    text_id = F.when(
        F.col("sql_execution_id_text").rlike(r"\A[-+]?\d+\z"), F.col("sql_execution_id_text").try_cast("bigint")
    )
    return exploded.select(
        *KEY_COLS,
        F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("stage_pos"),
        "job_id",
        "submission_time",
        F.col("si")["Stage ID"].alias("stage_id"),
        F.col("si")["Stage Attempt ID"].alias("stage_attempt_id"),
        F.col("si")["Number of Tasks"].alias("num_tasks"),
        F.coalesce(F.col("sql_execution_id_num"), text_id).alias("sql_execution_id"),
        F.when(F.col("no_stage_ids"), F.lit(None)).otherwise(F.col("stage_count_raw")).cast("int").alias("stage_count"),
    )


# A JSON text token by token: a string, or what lies between strings.
JSON_PIECES = r'"(?:[^"\\]|\\.)*+"|[^"]++'
# Numbers that a parser would write in another way: with a point or exponent, or longer than a long.
REWRITTEN_NUMBER = r"-?[0-9]+(?:[.eE][0-9.eE+-]*|(?<=[0-9]{20}))"


def _numbers_as_written(payload: Column) -> Column:
    """The payload with such numbers in quotes, so that parsing keeps their text."""
    pieces = F.regexp_extract_all(payload, F.lit(JSON_PIECES), F.lit(0))
    quoted = F.transform(
        pieces, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, f"({REWRITTEN_NUMBER})", '"$1"'))
    )
    return F.array_join(quoted, "")


def _accumulables(arr: Column) -> Column:
    def one(a: Column) -> Column:
        v = a["Value"]
        kind = F.schema_of_variant(v)
        as_text = F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
        return F.struct(
            a["ID"].alias("id"),
            _s(a["Name"]).alias("name"),
            F.when(v.isNotNull() & (kind != "VOID"), as_text).alias("value"),
        )

    return F.transform(arr, one)


def stage_events(events: DataFrame) -> DataFrame:
    """Stage submissions and completions with their Stage Info fields and accumulables."""
    submitted = "SparkListenerStageSubmitted"
    p = _parsed(events, [submitted, "SparkListenerStageCompleted"], S.STAGE_SUBMITTED)
    si = F.col("j")["Stage Info"]
    as_written = F.from_json(_numbers_as_written(F.col("payload")), S.STAGE_COMPLETED, STRICT)["Stage Info"]["Accumulables"]
    accumulables = F.when(F.col("payload").rlike(REWRITTEN_NUMBER), as_written).otherwise(si["Accumulables"])
    return p.select(
        *KEY_COLS,
        F.when(F.col("event_name") == submitted, "submitted").otherwise("completed").alias("action"),
        si["Stage ID"].alias("stage_id"),
        si["Stage Attempt ID"].alias("stage_attempt_id"),
        _s(si["Stage Name"]).alias("stage_name"),
        si["Number of Tasks"].alias("num_tasks"),
        si["Parent IDs"].alias("parent_ids"),
        _ts(si["Submission Time"]).alias("submission_time"),
        _ts(si["Completion Time"]).alias("completion_time"),
        _s(si["Failure Reason"]).alias("failure_reason"),
        _accumulables(accumulables).alias("accumulables"),
    )


def stage_executor_metrics(events: DataFrame) -> DataFrame:
    """One row per executor, stage attempt and peak metric."""
    p = _parsed(events, ["SparkListenerStageExecutorMetrics"], S.STAGE_EXECUTOR_METRICS)
    j = F.col("j")
    ex = p.select(
        *KEY_COLS,
        _s(j["Executor ID"]).alias("executor_id"),
        j["Stage ID"].alias("stage_id"),
        j["Stage Attempt ID"].alias("stage_attempt_id"),
        F.explode(j["Executor Metrics"]).alias("metric", "v"),
    )
    return ex.select(
        *KEY_COLS, "metric", "executor_id", "stage_id", "stage_attempt_id", variant_whole_number(F.col("v")).alias("value")
    )


def redact(key: Column, value: Column) -> tuple[Column, Column]:
    """Mask a value whose key or value matches Spark's default redaction pattern."""
    hit = F.coalesce(key.rlike(SECRET_PATTERN), F.lit(False)) | F.coalesce(value.rlike(SECRET_PATTERN), F.lit(False))
    return F.when(hit, F.lit(REDACTED)).otherwise(value), hit


def environment_entries(events: DataFrame) -> DataFrame:
    """One row per entry of the six sections of environment updates, values unmasked."""
    p = _parsed(events, ["SparkListenerEnvironmentUpdate"], S.ENVIRONMENT_UPDATE)
    sections = F.array(
        *[F.struct(F.lit(s).alias("section"), F.col("j")[s].alias("m")) for s in S.ENVIRONMENT_SECTIONS]
    )
    per_section = p.select(*KEY_COLS, F.explode(sections).alias("s"))
    entries = per_section.select(*KEY_COLS, F.col("s.section").alias("section"), F.explode(F.col("s.m")).alias("prop_key", "v"))
    return entries.select(*KEY_COLS, "section", "prop_key", _s(F.col("v")).alias("raw_value"))


def environment_properties(events: DataFrame) -> DataFrame:
    """Environment settings per section and key, secret values masked."""
    e = environment_entries(events)
    value, hit = redact(F.col("prop_key"), F.col("raw_value"))
    return e.select(*KEY_COLS, "section", "prop_key", value.alias("value"), hit.alias("is_redacted"))


def executor_events(events: DataFrame) -> DataFrame:
    """Executors added and removed: time, host, cores, profile, removal reason."""
    added = "SparkListenerExecutorAdded"
    ddl = S.EXECUTOR_ADDED + ", `Removed Reason` variant"
    p = _parsed(events, [added, "SparkListenerExecutorRemoved"], ddl)
    j = F.col("j")
    is_added = F.col("event_name") == added
    info = j["Executor Info"]
    return p.select(
        *KEY_COLS,
        F.when(is_added, "added").otherwise("removed").alias("action"),
        _ts(j["Timestamp"]).alias("event_time"),
        _s(j["Executor ID"]).alias("executor_id"),
        F.when(is_added, _s(info["Host"])).alias("host"),
        F.when(is_added, info["Total Cores"]).alias("total_cores"),
        F.when(is_added, info["Resource Profile Id"]).alias("resource_profile_id"),
        F.when(~is_added, _s(j["Removed Reason"])).alias("removed_reason"),
    )


def block_manager_events(events: DataFrame) -> DataFrame:
    """Block managers added and removed: time, executor, host, port, memory limits."""
    added = "SparkListenerBlockManagerAdded"
    p = _parsed(events, [added, "SparkListenerBlockManagerRemoved"], S.BLOCK_MANAGER_ADDED)
    j = F.col("j")
    is_added = F.col("event_name") == added
    bm = j["Block Manager ID"]
    return p.select(
        *KEY_COLS,
        F.when(is_added, "added").otherwise("removed").alias("action"),
        _ts(j["Timestamp"]).alias("event_time"),
        _s(bm["Executor ID"]).alias("executor_id"),
        _s(bm["Host"]).alias("host"),
        bm["Port"].alias("port"),
        F.when(is_added, j["Maximum Memory"]).alias("max_memory"),
        F.when(is_added, j["Maximum Onheap Memory"]).alias("max_onheap_memory"),
        F.when(is_added, j["Maximum Offheap Memory"]).alias("max_offheap_memory"),
    )


def block_updates(events: DataFrame) -> DataFrame:
    """Block status updates: executor, block, storage level, sizes in memory and on disk."""
    p = _parsed(events, ["SparkListenerBlockUpdated"], S.BLOCK_UPDATED)
    info = F.col("j")["Block Updated Info"]
    bm = info["Block Manager ID"]
    sl = info["Storage Level"]
    return p.select(
        *KEY_COLS,
        _s(bm["Executor ID"]).alias("executor_id"),
        _s(bm["Host"]).alias("host"),
        bm["Port"].alias("port"),
        _s(info["Block ID"]).alias("block_id"),
        sl["Use Disk"].alias("use_disk"),
        sl["Use Memory"].alias("use_memory"),
        sl["Use Off Heap"].alias("use_off_heap"),
        sl["Deserialized"].alias("deserialized"),
        sl["Replication"].alias("replication"),
        info["Memory Size"].alias("memory_size"),
        info["Disk Size"].alias("disk_size"),
    )


def rdd_unpersists(events: DataFrame) -> DataFrame:
    """RDD unpersist events."""
    p = _parsed(events, ["SparkListenerUnpersistRDD"], S.UNPERSIST_RDD)
    return p.select(*KEY_COLS, F.col("j")["RDD ID"].alias("rdd_id"))


def executor_exclusions(events: DataFrame) -> DataFrame:
    """Executors excluded and readmitted, under the legacy and the new names."""
    excluded = [SCHEDULER + "SparkListenerExecutorExcluded", SCHEDULER + "SparkListenerExecutorBlacklisted"]
    readmitted = [SCHEDULER + "SparkListenerExecutorUnexcluded", SCHEDULER + "SparkListenerExecutorUnblacklisted"]
    p = _parsed(events, excluded + readmitted, S.EXECUTOR_EXCLUSION)
    j = F.col("j")
    is_ex = F.col("event_name").isin(*excluded)
    return p.select(
        *KEY_COLS,
        F.when(is_ex, "excluded").otherwise("readmitted").alias("action"),
        _ts(j["time"]).alias("event_time"),
        _s(j["executorId"]).alias("executor_id"),
        F.when(is_ex, j["taskFailures"]).alias("task_failures"),
        F.col("event_name").contains("lacklisted").alias("is_legacy_name"),
    )


def node_exclusions(events: DataFrame) -> DataFrame:
    """Nodes excluded and readmitted, under the legacy and the new names."""
    excluded = [SCHEDULER + "SparkListenerNodeExcluded", SCHEDULER + "SparkListenerNodeBlacklisted"]
    readmitted = [SCHEDULER + "SparkListenerNodeUnexcluded", SCHEDULER + "SparkListenerNodeUnblacklisted"]
    p = _parsed(events, excluded + readmitted, S.NODE_EXCLUSION)
    j = F.col("j")
    is_ex = F.col("event_name").isin(*excluded)
    return p.select(
        *KEY_COLS,
        F.when(is_ex, "excluded").otherwise("readmitted").alias("action"),
        _ts(j["time"]).alias("event_time"),
        _s(j["hostId"]).alias("host"),
        F.when(is_ex, j["executorFailures"]).alias("executor_failures"),
        F.col("event_name").contains("lacklisted").alias("is_legacy_name"),
    )


def stage_exclusions(events: DataFrame) -> DataFrame:
    """Executors or nodes excluded for one stage attempt."""
    executor_names = [SCHEDULER + "SparkListenerExecutorExcludedForStage", SCHEDULER + "SparkListenerExecutorBlacklistedForStage"]
    node_names = [SCHEDULER + "SparkListenerNodeExcludedForStage", SCHEDULER + "SparkListenerNodeBlacklistedForStage"]
    p = _parsed(events, executor_names + node_names, S.STAGE_EXCLUSION)
    j = F.col("j")
    is_exec = F.col("event_name").isin(*executor_names)
    return p.select(
        *KEY_COLS,
        F.when(is_exec, "executor").otherwise("node").alias("scope"),
        _ts(j["time"]).alias("event_time"),
        F.when(is_exec, _s(j["executorId"])).otherwise(_s(j["hostId"])).alias("target"),
        F.when(is_exec, j["taskFailures"]).otherwise(j["executorFailures"]).alias("failures"),
        j["stageId"].alias("stage_id"),
        j["stageAttemptId"].alias("stage_attempt_id"),
        F.col("event_name").contains("lacklisted").alias("is_legacy_name"),
    )


def unschedulable_task_sets(events: DataFrame) -> DataFrame:
    """Task sets that became unschedulable and schedulable again (no time of their own)."""
    added = SCHEDULER + "SparkListenerUnschedulableTaskSetAdded"
    p = _parsed(events, [added, SCHEDULER + "SparkListenerUnschedulableTaskSetRemoved"], S.UNSCHEDULABLE_TASK_SET)
    j = F.col("j")
    return p.select(
        *KEY_COLS,
        F.when(F.col("event_name") == added, "added").otherwise("removed").alias("action"),
        j["stageId"].alias("stage_id"),
        j["stageAttemptId"].alias("stage_attempt_id"),
    )


def resource_profiles(events: DataFrame) -> DataFrame:
    """One row per profile, scope and resource, with amount, discovery script and vendor."""
    p = _parsed(events, ["SparkListenerResourceProfileAdded"], S.RESOURCE_PROFILE_ADDED)
    j = F.col("j")
    executor = p.select(
        *KEY_COLS,
        F.lit("executor").alias("scope"),
        j["Resource Profile Id"].alias("resource_profile_id"),
        F.explode(j["Executor Resource Requests"]).alias("resource", "r"),
    ).select(
        *KEY_COLS,
        "scope",
        "resource",
        "resource_profile_id",
        F.col("r")["Amount"].alias("amount"),
        _s(F.col("r")["Discovery Script"]).alias("discovery_script"),
        _s(F.col("r")["Vendor"]).alias("vendor"),
    )
    task = p.select(
        *KEY_COLS,
        F.lit("task").alias("scope"),
        j["Resource Profile Id"].alias("resource_profile_id"),
        F.explode(j["Task Resource Requests"]).alias("resource", "r"),
    ).select(
        *KEY_COLS,
        "scope",
        "resource",
        "resource_profile_id",
        F.col("r")["Amount"].alias("amount"),
        F.lit(None).cast("string").alias("discovery_script"),
        F.lit(None).cast("string").alias("vendor"),
    )
    return executor.unionByName(task)


def other_events(events: DataFrame) -> DataFrame:
    """Every event of a kind outside the listener's own set, with class, body and time."""
    ev = classify(events)
    name = F.col("event_name")
    others = ev.where(
        name.isNotNull() & ~name.startswith("SparkListener") & ~name.startswith(SCHEDULER + "SparkListener")
    )
    j = F.from_json("payload", "`time` variant, `timestamp` variant", STRICT)
    t = F.coalesce(_epoch_number(j["time"]), _epoch_number(j["timestamp"]))
    return others.select(
        *KEY_COLS, name.alias("event_class"), F.col("payload").alias("body"), F.timestamp_millis(t).alias("event_time")
    )


def _epoch_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.floor(F.try_variant_get(v, "$", "double")).cast("bigint"))


TYPED_TABLES = {
    "application_events": application_events,
    "job_starts": job_starts,
    "stage_events": stage_events,
    "stage_executor_metrics": stage_executor_metrics,
    "environment_properties": environment_properties,
    "executor_events": executor_events,
    "block_manager_events": block_manager_events,
    "block_updates": block_updates,
    "rdd_unpersists": rdd_unpersists,
    "executor_exclusions": executor_exclusions,
    "node_exclusions": node_exclusions,
    "stage_exclusions": stage_exclusions,
    "unschedulable_task_sets": unschedulable_task_sets,
    "resource_profiles": resource_profiles,
    "other_events": other_events,
}
