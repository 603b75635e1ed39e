"""Stored logs rewritten line by line: secrets masked for sharing, and abandoned logs closed for replay.

Both take the rows of ``stored.load_stored_logs`` and give rows for the log
file sink. Lines stay in the JVM, except those that can hold settings when
secrets are masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json import REASON_MISSING_EVENT, judge_payloads
from eventlake.functions.redaction import mask
from eventlake.operators.stored import path_parts, with_path_parts
from eventlake.operators.typed import REDACTED, SECRET_PATTERN
from eventlake.schemas import ENVIRONMENT_SECTIONS
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

# The members that hold settings, by event.
SETTINGS = {
    "SparkListenerEnvironmentUpdate": ENVIRONMENT_SECTIONS,
    "SparkListenerJobStart": ["Properties"],
    "SparkListenerStageSubmitted": ["Properties"],
}
IDLE_HOURS = 24


def _judged(rows: DataFrame) -> DataFrame:
    """Add ``event_name`` and ``is_object``: whether the line is exactly one JSON object."""
    whole = F.col("reason").isNull() | (F.col("reason") == REASON_MISSING_EVENT)
    return judge_payloads(rows).withColumn("is_object", F.coalesce(whole & F.col("payload").rlike(r"\A\s*\{"), F.lit(False))).drop("reason")


@F.pandas_udf(T.StructType().add("line", T.StringType()).add("masked", T.IntegerType()))
def _masked(lines: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    secret = re.compile(SECRET_PATTERN)
    for texts, events in lines:
        found = [(None, 0) if t is None else mask(t, set(SETTINGS[e]), secret, REDACTED) for t, e in zip(texts, events)]
        yield pd.DataFrame(found, columns=["line", "masked"])


def redacted_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``masked``, the number of secrets masked in the line, and ``withheld``.

    A line that isn't one JSON object can't be judged: it is withheld, and its text is null.
    """
    can_hold = F.col("is_object") & F.coalesce(F.col("event_name").isin(*SETTINGS), F.lit(False))
    judged = _judged(rows).withColumn("r", _masked(F.when(can_hold, F.col("payload")), "event_name"))
    text = F.when(F.col("is_object"), F.coalesce("r.line", "payload"))
    return judged.withColumns({"payload": text, "masked": F.col("r.masked"), "withheld": ~F.col("is_object")}).drop("r", "event_name", "is_object")


def written_bytes(payload: Column) -> Column:
    """Bytes of a line in a file, with its newline."""
    return F.octet_length(payload) + 1


def redaction_report(redacted: DataFrame) -> DataFrame:
    """Per source file: lines and bytes of the new file, secrets masked, lines withheld."""
    kept = ~F.col("withheld")
    return redacted.groupBy("file_path", "run_id", "segment").agg(
        F.count_if(kept).alias("rows"),
        F.coalesce(F.sum(F.when(kept, written_bytes(F.col("payload")))), F.lit(0)).alias("bytes"),
        F.sum("masked").alias("redacted"),
        F.count_if("withheld").alias("withheld"),
    )


def withheld_lines(redacted: DataFrame) -> DataFrame:
    """``file_path, line_no`` of the withheld lines."""
    first = redacted.groupBy("file_path").agg(F.min("seq").alias("first"))
    return redacted.where("withheld").join(first, "file_path").select("file_path", (F.col("seq") - F.col("first") + 1).alias("line_no"))


def log_states(rows: DataFrame, listing: DataFrame, idle_hours: float = IDLE_HOURS) -> DataFrame:
    """``log_dir, run_id, status`` of every log: ``complete``, ``abandoned`` or ``live``.

    A log without a final marker is abandoned when none of its objects has changed
    for ``idle_hours`` before the newest object of the listing.
    """
    newest = with_path_parts(listing, "path").where(F.col("log_dir").isNotNull()).groupBy("log_dir").agg(F.max("modified_ts").alias("changed"))
    now = listing.select(F.max("modified_ts")).scalar()
    idle = (F.unix_micros(now) - F.unix_micros("changed")) > int(idle_hours * 3_600_000_000)
    logs = rows.groupBy(path_parts(F.col("file_path"))["log_dir"].alias("log_dir"), "run_id").agg(F.max("is_complete").alias("is_complete"))
    status = F.when(F.col("is_complete"), "complete").when(F.coalesce(idle, F.lit(False)), "abandoned").otherwise("live")
    return logs.join(newest, "log_dir", "left").select("log_dir", "run_id", status.alias("status"))


def repaired_rows(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of the logs that aren't live: broken lines dropped, segments renumbered from 1 without gaps, the log complete."""
    placed = rows.withColumn("log_dir", path_parts(F.col("file_path"))["log_dir"])
    ended = placed.join(states.where(F.col("status") != "live").select("log_dir"), "log_dir", "left_semi")
    whole = _judged(ended).where("is_object").drop("is_object", "event_name")
    order = Window.partitionBy("log_dir").orderBy("segment")
    numbers = whole.select("log_dir", "segment").distinct().withColumn("number", F.row_number().over(order))
    return whole.join(numbers, ["log_dir", "segment"]).drop("segment").withColumnRenamed("number", "segment").withColumn("is_complete", F.lit(True))


def repair_report(rows: DataFrame, states: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per log: its status, and the files, lines and bytes written and the lines dropped, all 0 for a live log."""
    lines = rows.groupBy(path_parts(F.col("file_path"))["log_dir"].alias("log_dir")).agg(F.count("*").alias("lines"))
    kept = repaired.groupBy("log_dir").agg(
        F.max("segment").alias("segments"), F.count("*").alias("rows"), F.sum(written_bytes(F.col("payload"))).alias("bytes")
    )
    or_none = lambda c: F.coalesce(c, F.lit(0))
    dropped = F.when(F.col("status") == "live", 0).otherwise(F.col("lines") - or_none(F.col("rows")))
    return states.join(lines, "log_dir").join(kept, "log_dir", "left").select(
        "log_dir", "run_id", "status", or_none(F.col("segments")).alias("segments"), or_none(F.col("rows")).alias("rows"),
        or_none(F.col("bytes")).alias("bytes"), dropped.cast("long").alias("dropped_lines"),
    )
