"""Alerts for stages that run too long, kept current as captured events arrive.

A built-in streaming aggregate chooses the copy that counts of each (log, seq),
so the order of arrival doesn't matter. Each micro-batch saves what its changed
positions say about stages in a folder named by the batch id, judges the logs
that it touched again, and writes the alert table as a new version. A batch
that is run again after a failure replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import typed
from eventlake.operators.capture import key_equal
from eventlake.operators.stages import ATTEMPT, HOUR_MS, overdue_stages
from eventlake.schemas import LOG_KEY
from eventlake.sources import versions
from eventlake.streaming.tables import copy_order, latest_table

STAGE_FIELDS = ["stage_id", "stage_attempt_id", "stage_name", "submission_time", "completion_time"]
LOG_DDL = "run_id string, app_id string, attempt_id string"
STAGE_DDL = "stage_id int, stage_attempt_id int, stage_name string, submission_time timestamp, completion_time timestamp"
SEEN_SCHEMA = f"{LOG_DDL}, seq long, {STAGE_DDL}, batch int"
ARRIVAL_SCHEMA = f"{LOG_DDL}, last_arrival timestamp, batch int"
ALERT_SCHEMA = f"{LOG_DDL}, {STAGE_DDL}, elapsed_ms long"


def changed_positions(events: DataFrame) -> DataFrame:
    """Streaming: each (log, seq) that a batch touches, and the latest arrival of any copy of it.

    ``of_stage`` tells whether any copy may be a stage event. Only then is there a ``payload``, that of the copy that counts.
    """
    of_stage = F.coalesce(F.col("payload").contains("SparkListenerStage") | F.col("payload").contains("\\u"), F.lit(False))
    best = events.groupBy(*LOG_KEY, "seq").agg(
        F.min(F.struct(*copy_order())).alias("kept"), F.max("arrival_ts").alias("last_arrival"), F.max(of_stage).alias("of_stage")
    )
    return best.select(*LOG_KEY, "seq", F.when(F.col("of_stage"), F.col("kept.payload")).alias("payload"), "last_arrival", "of_stage")


def _kept(spark: SparkSession, path: str, schema: str, logs: DataFrame) -> DataFrame:
    """What all batches so far saved of these logs."""
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.join(logs, key_equal(rows, logs), "left_semi")


def raise_alerts(base: str, limit_ms: int):
    """foreachBatch: bring the alert table up to date for the logs of a batch."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = {name: os.path.join(base, name) for name in ("arrived", "stages", "arrivals", "alerts")}
        here = {name: os.path.join(path, f"batch={batch_id}") for name, path in folder.items()}
        batch.write.mode("overwrite").parquet(here["arrived"])  # once: each use of the batch would run its aggregate again
        arrived = spark.read.parquet(here["arrived"])

        # Another copy may count now, which is no stage event: the position is then saved without a stage.
        positions = arrived.where("of_stage").select(*LOG_KEY, "seq")
        stages = typed.stage_events(arrived.where("of_stage")).select(*LOG_KEY, "seq", *STAGE_FIELDS)
        said = positions.join(stages, key_equal(positions, stages, [*LOG_KEY, "seq"]), "left")
        said.select(*[positions[k] for k in positions.columns], *STAGE_FIELDS).write.mode("overwrite").parquet(here["stages"])
        arrived.groupBy(*LOG_KEY).agg(F.max("last_arrival").alias("last_arrival")).write.mode("overwrite").parquet(here["arrivals"])

        logs = spark.read.parquet(here["arrivals"]).select(*LOG_KEY)
        latest = _kept(spark, folder["stages"], SEEN_SCHEMA, logs).groupBy(*LOG_KEY, "seq").agg(F.max_by(F.struct(*STAGE_FIELDS), "batch").alias("s"))
        last = _kept(spark, folder["arrivals"], ARRIVAL_SCHEMA, logs).groupBy(*LOG_KEY).agg(F.max("last_arrival").alias("last_arrival"))
        alerts = overdue_stages(latest.select(*LOG_KEY, "seq", "s.*"), last, limit_ms)
        previous = versions.latest(spark, folder["alerts"], batch_id)
        if previous is not None:
            old = spark.read.parquet(previous)
            alerts = old.join(logs, key_equal(old, logs), "left_anti").unionByName(alerts)
        alerts.write.mode("overwrite").parquet(versions.version_path(folder["alerts"], batch_id))

    return judge


def start_overdue_stream(events: DataFrame, base: str, checkpoint: str, limit_ms: int = HOUR_MS):
    """Keep alerts under ``base`` for stage attempts that take longer than ``limit_ms``."""
    writer = changed_positions(events).writeStream.outputMode("update").foreachBatch(raise_alerts(base, limit_ms))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts that the input so far gives rise to."""
    return latest_table(spark, os.path.join(base, "alerts"), ALERT_SCHEMA).select(*LOG_KEY, *ATTEMPT, "stage_name", "submission_time", "completion_time", "elapsed_ms")
