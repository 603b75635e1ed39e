"""SQL executions, plan trees, streaming query progress and job stage graphs, from captured events.

SQL and streaming events are not listener kinds of their own; they arrive as
other events with their class name and JSON body. Plan trees nest to any
depth, so they are walked by an Arrow-batched pandas function that returns
(operator, depth) pairs; everything around it stays in Spark. A job's stage
graph is small and bounded (the stages one job lists); the longest paths of a
log's jobs are found in one ``applyInPandas`` call per log, whose input is
only the slim (job, stage, parents, weight) rows.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from eventlake.functions.json import STRICT, variant_string, variant_whole_number
from eventlake.functions.medians import median, with_ranks
from eventlake.operators.capture import key_equal
from eventlake.operators.typed import classify
from eventlake.schemas import LOG_KEY
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
QUERY_PROGRESS = "org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent"

PROGRESS = (
    "`progress` struct<`id`: string, `runId`: string, `name`: string, `batchId`: bigint, `timestamp`: string, "
    "`numInputRows`: bigint, `inputRowsPerSecond`: double, `processedRowsPerSecond`: double, "
    "`durationMs`: struct<`triggerExecution`: bigint>>"
)


def _first_starts(events: DataFrame, values: list[str | Column], *others: Column) -> DataFrame:
    """Per SQL execution: ``values`` of its first start event, as fields of ``s``, and ``others``, aggregates over all its events."""
    start = F.when(F.col("event_class") == SQL_START, F.struct("seq", *values))
    return events.groupBy(*LOG_KEY, "execution_id").agg(F.min(start).alias("s"), *others)


def sql_execution_durations(others: DataFrame, *more: str) -> DataFrame:
    """One row per SQL execution of a log: start, end, duration, description, error and status.

    ``more`` are columns of ``others`` to add, as they are in the execution's first start event.
    """
    rows = others.where(F.col("event_class").isin(SQL_START, SQL_END))
    j = F.from_json("body", "`executionId` variant, `time` variant, `description` variant, `errorMessage` variant", STRICT)
    parsed = rows.select(
        *LOG_KEY, "seq", "event_class", *more, variant_whole_number(j["executionId"]).alias("execution_id"), j.alias("j")
    ).where(F.col("execution_id").isNotNull())
    time = F.timestamp_millis(variant_whole_number(F.col("j")["time"])).alias("t")
    first_end = F.min(F.when(F.col("event_class") == SQL_END, F.struct("seq", time, variant_string(F.col("j")["errorMessage"]).alias("e"))))
    per_exec = _first_starts(parsed, [time, variant_string(F.col("j")["description"]).alias("d"), *more], first_end.alias("e"))
    start, end = F.col("s.t"), F.col("e.t")
    status = (
        F.when(F.col("e").isNull(), F.lit("open"))
        .when(F.coalesce(F.length(F.col("e.e")) > 0, F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("succeeded"))
    )
    return per_exec.select(
        *LOG_KEY,
        "execution_id",
        start.alias("start_time"),
        end.alias("end_time"),
        F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1000).cast("bigint").alias("duration_ms"),
        F.col("s.d").alias("description"),
        F.col("e.e").alias("error_message"),
        status.alias("status"),
        *[F.col("s")[c].alias(c) for c in more],
    )


def _walk(node, depth, out):
    stack = [(node, depth)]
    while stack:
        n, d = stack.pop()
        if not isinstance(n, dict):
            continue
        name = n.get("nodeName")
        if isinstance(name, str):
            out.append((name, d))
        children = n.get("children")
        if isinstance(children, list):
            stack.extend((c, d + 1) for c in children)


PLAN_NODES = T.ArrayType(
    T.StructType([T.StructField("operator", T.StringType()), T.StructField("depth", T.IntegerType())])
)


@pandas_udf(PLAN_NODES)
def plan_operators(bodies: pd.Series) -> pd.Series:
    """Every node of a SQL execution's ``sparkPlanInfo`` tree as (nodeName, depth), root at depth 1."""

    def one(text):
        try:
            tree = json.loads(text).get("sparkPlanInfo")
        except (TypeError, ValueError, AttributeError):
            return None
        if not isinstance(tree, dict):
            return None
        out = []
        _walk(tree, 1, out)
        return [{"operator": o, "depth": d} for o, d in out]

    return bodies.map(one)


def sql_plan_operator_counts(others: DataFrame) -> DataFrame:
    """Per SQL execution: how many plan nodes carry each operator name, and its deepest level."""
    starts = others.where(F.col("event_class") == SQL_START)
    ids = starts.select(
        *LOG_KEY, "seq", "event_class", "body",
        variant_whole_number(F.from_json("body", "`executionId` variant", STRICT)["executionId"]).alias("execution_id"),
    ).where(F.col("execution_id").isNotNull())
    nodes = _first_starts(ids, ["body"]).select(*LOG_KEY, "execution_id", F.explode(plan_operators(F.col("s.body"))).alias("n"))
    return nodes.groupBy(*LOG_KEY, "execution_id", F.col("n.operator").alias("operator")).agg(
        F.count(F.lit(1)).alias("nodes"), F.max("n.depth").cast("int").alias("max_depth")
    )


def plan_text(tree) -> str | None:
    """A plan tree as its operators' names, such as ``Sort(Join(Scan,Scan))``; None for what isn't a tree."""
    if not isinstance(tree, dict):
        return None
    pieces, todo = [], [tree]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        name, children = part.get("nodeName"), part.get("children")
        pieces.append(name if isinstance(name, str) else "")
        below = [c for c in children if isinstance(c, dict)] if isinstance(children, list) else []
        if below:
            inner = [piece for child in below for piece in (",", child)][1:]
            todo += [")", *reversed(inner), "("]
    return "".join(pieces) or None


@pandas_udf(T.StringType())
def plan_texts(bodies: pd.Series) -> pd.Series:
    """The ``plan_text`` of each SQL execution's ``sparkPlanInfo``."""

    def one(text):
        try:
            return plan_text(json.loads(text).get("sparkPlanInfo"))
        except (TypeError, ValueError, AttributeError):
            return None

    return bodies.map(one)


def sql_plan_history(others: DataFrame, runs: DataFrame) -> DataFrame:
    """Per query of an application, told by its description, and plan: how often, when and how fast it ran.

    ``slowdown`` compares a plan's median time with that of the query's fastest plan. ``runs`` has one row per run.
    """
    # Start events become short plan texts before they are grouped, so their long bodies stay where they are.
    planned = others.withColumn("plan", plan_texts(F.when(F.col("event_class") == SQL_START, F.col("body"))))
    times = sql_execution_durations(planned, "plan").where((F.length("description") > 0) & F.col("plan").isNotNull())
    ran = times.select("run_id", "description", "plan", "start_time", F.when(F.col("status") == "succeeded", F.col("duration_ms")).alias("ms"))
    plan_key = ["app_name", "description", "plan"]
    # One row for each run and distinct time: only these are sorted for the median.
    counted = ran.join(runs.select("run_id", "app_name"), "run_id").groupBy(*plan_key, "run_id", "ms").agg(
        F.count("*").alias("executions"), F.count("ms").alias("timed"), F.min("start_time").alias("first"), F.max("start_time").alias("last")
    )
    history = with_ranks(counted, plan_key, "ms", "timed").groupBy(*plan_key).agg(
        F.sum("executions").alias("executions"), F.count_distinct("run_id").alias("runs"),
        F.min("first").alias("first_start"), F.max("last").alias("last_start"), median("ms").alias("median_ms"),
    )
    fastest = F.min(F.when(F.col("median_ms") > 0, F.col("median_ms"))).over(Window.partitionBy("app_name", "description"))
    return history.withColumn("slowdown", F.col("median_ms") / fastest)


def streaming_batch_progress(others: DataFrame) -> DataFrame:
    """One row per streaming micro-batch of a log, from its first progress event."""
    rows = others.where(F.col("event_class") == QUERY_PROGRESS)
    p = F.from_json("body", PROGRESS, STRICT)["progress"]
    parsed = rows.select(
        *LOG_KEY,
        "seq",
        p["id"].alias("query_id"),
        p["batchId"].alias("batch_id"),
        p["runId"].alias("run_uuid"),
        p["name"].alias("query_name"),
        p["timestamp"].try_cast("timestamp").alias("progress_time"),
        p["numInputRows"].alias("input_rows"),
        p["inputRowsPerSecond"].alias("input_rows_per_sec"),
        p["processedRowsPerSecond"].alias("processed_rows_per_sec"),
        p["durationMs"]["triggerExecution"].alias("trigger_ms"),
    ).where(F.col("query_id").isNotNull() & F.col("batch_id").isNotNull())
    rest = ["run_uuid", "query_name", "progress_time", "input_rows", "input_rows_per_sec", "processed_rows_per_sec", "trigger_ms"]
    first = parsed.groupBy(*LOG_KEY, "query_id", "batch_id").agg(F.min(F.struct("seq", *rest)).alias("f"))
    return first.select(*LOG_KEY, "query_id", "batch_id", *[F.col(f"f.{c}").alias(c) for c in rest])


def streaming_throughput_hourly(progress: DataFrame) -> DataFrame:
    """Per streaming query name and UTC hour: batches, rows, mean processing rate, slowest trigger."""
    timed = progress.where(F.col("progress_time").isNotNull())
    return timed.groupBy("query_name", F.date_trunc("hour", "progress_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("input_rows").cast("bigint").alias("input_rows"),
        F.avg("processed_rows_per_sec").alias("mean_processed_rows_per_sec"),
        F.max("trigger_ms").alias("max_trigger_ms"),
    )


# The part of a job start that describes its stage graph.
JOB_GRAPH = "`Job ID` int, `Stage Infos` array<struct<`Stage ID`: int, `Parent IDs`: array<int>>>"

CRITICAL_PATH_SCHEMA = (
    "run_id string, app_id string, attempt_id string, job_id int, critical_path_ms long, path_stages int, stages int"
)


def _longest_path(weight: dict[int, int], parents: dict[int, list[int]]) -> tuple[int, int, int]:
    """(heaviest path weight, most stages on such a path, stage count) of one job's stage graph.

    Longest path in a DAG by memoized depth-first search; an edge that would
    close a cycle is ignored, so malformed graphs still finish.
    """
    best: dict[int, tuple[int, int]] = {}
    for root in weight:
        stack = [(root, False)]
        on_path = set()
        while stack:
            s, expanded = stack.pop()
            if s in best:
                continue
            if not expanded:
                on_path.add(s)
                stack.append((s, True))
                stack.extend((p, False) for p in parents[s] if p not in best and p not in on_path)
                continue
            on_path.discard(s)
            candidates = [(weight[s], 1)] + [
                (best[p][0] + weight[s], best[p][1] + 1) for p in parents[s] if p in best
            ]
            best[s] = max(candidates)
    top = max(best.values()) if best else (0, 0)
    return int(top[0]), int(top[1]), len(weight)


def _critical_paths(pdf: pd.DataFrame) -> pd.DataFrame:
    jobs: dict[int, tuple[dict, dict]] = {}
    for job_id, stage_id, parent_ids, w in zip(pdf["job_id"], pdf["stage_id"], pdf["parent_ids"], pdf["weight"]):
        weight, parents = jobs.setdefault(int(job_id), ({}, {}))
        if pd.isna(stage_id) or int(stage_id) in weight:
            continue
        sid = int(stage_id)
        weight[sid] = int(w) if pd.notna(w) else 0
        parents[sid] = [] if parent_ids is None else [int(p) for p in parent_ids if p is not None and int(p) != sid]
    rows = []
    for job_id, (weight, parents) in jobs.items():
        for sid in parents:
            parents[sid] = [p for p in parents[sid] if p in weight]
        rows.append((job_id, *_longest_path(weight, parents)))
    first = pdf.iloc[0]
    return pd.DataFrame(
        {
            "run_id": first["run_id"],
            "app_id": first["app_id"],
            "attempt_id": first["attempt_id"],
            "job_id": [r[0] for r in rows],
            "critical_path_ms": [r[1] for r in rows],
            "path_stages": [r[2] for r in rows],
            "stages": [r[3] for r in rows],
        }
    )


def job_critical_path(events: DataFrame, durations: DataFrame) -> DataFrame:
    """Per job: the heaviest chain of dependent stages by stage duration, its length and the stage count."""
    jobs = classify(events).where(F.col("event_name") == "SparkListenerJobStart")
    j = F.from_json("payload", JOB_GRAPH, STRICT)
    starts = jobs.select(*LOG_KEY, "seq", j["Job ID"].alias("job_id"), j["Stage Infos"].alias("infos")).where(
        F.col("job_id").isNotNull()
    )
    first = starts.groupBy(*LOG_KEY, "job_id").agg(F.min(F.struct("seq", "infos")).alias("f"))
    stages = first.select(*LOG_KEY, "job_id", F.explode_outer("f.infos").alias("si")).select(
        *LOG_KEY, "job_id", F.col("si")["Stage ID"].alias("stage_id"), F.col("si")["Parent IDs"].alias("parent_ids")
    )
    weights = durations.groupBy(*LOG_KEY, "stage_id").agg(
        F.max(F.struct("stage_attempt_id", "duration_ms")).alias("w")
    ).select(*LOG_KEY, "stage_id", F.col("w.duration_ms").alias("weight"))
    s, w = stages.alias("s"), weights.alias("w")
    cond = key_equal(s, w) & (F.col("s.stage_id") == F.col("w.stage_id"))
    weighted = s.join(w, cond, "left").select("s.*", F.col("w.weight").alias("weight"))
    return weighted.groupBy(*LOG_KEY).applyInPandas(_critical_paths, CRITICAL_PATH_SCHEMA)
