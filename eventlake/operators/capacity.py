"""How much of the cluster the logged applications held: cores by the hour, and memory asked for against memory used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.settings import size_bytes
from eventlake.operators.capture import key_equal
from eventlake.operators.policy import effective_conf
from eventlake.schemas import LOG_KEY

HOUR = 3_600_000_000  # microseconds
MINUTE = 60_000_000
HEAP_METRIC = "JVMHeapMemory"
EXECUTOR_MEMORY = "spark.executor.memory"
DEFAULT_EXECUTOR_MEMORY = "1g"


def held_executors(lifetimes: DataFrame, ends: DataFrame) -> DataFrame:
    """Executors with the span ``[start_us, end_us)`` that they were held, and their ``cores``.

    An executor that was never removed is held until its log ends. One without an end, or with
    an end no later than its start, is never held.
    """
    live = lifetimes.where(F.col("added_time").isNotNull())
    held = live.join(ends, key_equal(live, ends), "left").select(
        *[live[k] for k in LOG_KEY],
        F.coalesce("total_cores", F.lit(0)).cast("long").alias("cores"),
        F.unix_micros("added_time").alias("start_us"),
        F.unix_micros(F.coalesce("removed_time", "log_end")).alias("end_us"),
    )
    return held.where(F.col("end_us") > F.col("start_us"))


def _floor(us: Column, unit: int) -> Column:
    return us - F.pmod(us, F.lit(unit))


def cluster_cores_timeline(held: DataFrame) -> DataFrame:
    """Per UTC hour in which an executor is held: logs, mean cores, and the most cores at one instant.

    The number of cores at an instant is a running total over all logs. It is taken within each minute,
    on top of the total before that minute, so that only one row a minute is ever sorted in one place.
    ``held`` is read several times: save it first.
    """
    start, end, hour = F.col("start_us"), F.col("end_us"), F.col("hour_us")
    spread = held.withColumn("hour_us", F.explode(F.sequence(_floor(start, HOUR), _floor(end - 1, HOUR), F.lit(HOUR))))
    core_us = F.col("cores") * (F.least(end, hour + HOUR) - F.greatest(start, hour))
    hours = spread.groupBy("hour_us", *LOG_KEY).agg(F.sum(core_us).alias("core_us"))
    hours = hours.groupBy("hour_us").agg(F.count("*").alias("logs"), F.sum("core_us").alias("core_us"))

    # An hour's start counts as an instant of its own, with the cores carried over.
    changes = [held.select(start.alias("t"), "cores"), held.select(end.alias("t"), -F.col("cores")), spread.select(hour.alias("t"), F.lit(0))]
    instants = changes[0].union(changes[1]).union(changes[2]).groupBy("t").agg(F.sum("cores").alias("change"))
    instants = instants.withColumn("minute", _floor(F.col("t"), MINUTE))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change"))
    minutes = minutes.select("minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.join(minutes, "minute").select("t", (F.col("before") + F.sum("change").over(so_far)).alias("cores"))
    peaks = running.groupBy(_floor(F.col("t"), HOUR).alias("hour_us")).agg(F.max(F.struct("cores", (-F.col("t")).alias("neg_t"))).alias("peak"))
    return hours.join(peaks, "hour_us").select(
        F.timestamp_micros("hour_us").alias("hour"),
        "logs",
        (F.col("core_us") / HOUR).alias("mean_cores"),
        F.col("peak.cores").alias("peak_cores"),
        F.timestamp_micros(-F.col("peak.neg_t")).alias("peak_time"),
    )


def executor_memory_headroom(metrics: DataFrame, runs: DataFrame, conf: DataFrame) -> DataFrame:
    """Per application name: the heap that its newest run asks for each executor, and the most that any executor used.

    ``runs`` has one row per run. ``used_share`` may exceed 1, where earlier runs used more than the newest may.
    """
    on_executors = (F.col("metric") == HEAP_METRIC) & F.col("value").isNotNull() & (F.col("executor_id") != "driver")
    peaks = metrics.where(on_executors).groupBy("run_id").agg(F.max("value").alias("peak"))
    used = peaks.join(runs.select("run_id", "app_name"), "run_id").groupBy("app_name").agg(F.count("*").alias("runs"), F.max("peak").alias("peak_bytes"))

    newest = runs.groupBy("app_name").agg(F.max(F.struct("start_ts", "run_id"))["run_id"].alias("run_id"))
    asked = effective_conf(conf.where(F.col("conf_key") == EXECUTOR_MEMORY)).select("run_id", "conf_value")
    text = F.coalesce("conf_value", F.lit(DEFAULT_EXECUTOR_MEMORY))
    size = size_bytes(F.when(text.rlike(r"\A[0-9]+\z"), F.concat(text, F.lit("m"))).otherwise(text))  # a bare number means MiB
    configured = newest.join(asked, "run_id", "left").select("app_name", size.alias("configured_bytes"))
    share = F.when(F.col("configured_bytes") > 0, F.col("peak_bytes") / F.col("configured_bytes"))
    return used.join(configured, key_equal(used, configured, ["app_name"])).select(
        used["app_name"], "runs", "peak_bytes", "configured_bytes", share.alias("used_share")
    )
