"""Operators over the configuration table: effective settings, intervals, policies, run directories.

Settings arrive as ``(run_id, conf_key, conf_value, set_order)`` rows; a later
``set_order`` overrides an earlier one for the same key. Every step is a
grouped aggregate on ``run_id`` (map-side partial aggregation, one shuffle) or
a narrow projection, so the settings of any number of runs resolve in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.paths import run_directory, run_directory_id
from eventlake.functions.settings import (
    DEFAULT_INTERVAL_MS,
    DEFAULT_MAX_FILE_SIZE,
    DEFAULT_MIN_FILE_SIZE,
    DEFAULT_OVERWRITE,
    MIN_VALID_MAX_FILE_BYTES,
    interval_ms,
    interval_valid,
    size_bytes,
)

DEFAULT_PREFIX = "spark.eventLog.mirror."

# The mirror's own setting names, after the prefix.
DIR = "dir"
MAX_FILE_SIZE = "rolling.maxFileSize"
MIN_FILE_SIZE = "rolling.minFileSize"
MAX_FILES_TO_RETAIN = "rolling.maxFilesToRetain"
OVERWRITE = "rolling.overwrite"
ROTATION_INTERVAL = "rotation.interval"
POLICY_KEYS = [DIR, MAX_FILE_SIZE, MIN_FILE_SIZE, MAX_FILES_TO_RETAIN, OVERWRITE, ROTATION_INTERVAL]


def effective_conf(conf: DataFrame) -> DataFrame:
    """The value in force per (run, key): the one with the greatest ``set_order``.

    Keys compare exactly. ``times_set`` counts distinct ``set_order`` values, so
    exact repeated rows count once. ``max`` over a struct led by ``set_order``
    is a partial aggregate, so only one row per key and map task is shuffled.
    """
    latest = F.max(F.struct(F.col("set_order").alias("o"), F.col("conf_value").alias("v")))
    return conf.groupBy("run_id", "conf_key").agg(
        latest.alias("l"), F.count_distinct("set_order").cast("int").alias("times_set")
    ).select(
        "run_id",
        "conf_key",
        F.col("l.v").alias("conf_value"),
        F.col("l.o").alias("set_order"),
        "times_set",
    )


def normalize_intervals(conf: DataFrame, key: str = DEFAULT_PREFIX + ROTATION_INTERVAL) -> DataFrame:
    """One row per (run, set_order) of the rotation interval key, with ``interval_ms`` and ``is_valid``."""
    rows = conf.where(F.col("conf_key") == key).dropDuplicates(["run_id", "set_order"])
    return rows.select(
        "run_id",
        "set_order",
        "conf_value",
        interval_ms("conf_value").alias("interval_ms"),
        interval_valid("conf_value").alias("is_valid"),
    )


def resolve_log_policy(conf: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each run's effective logging policy, with defaults, and whether logging is on.

    One grouped pass: for each policy key the latest ``(set_order, value)`` is
    kept by a conditional ``max``; keys outside the policy are filtered out at
    the scan side. An effective null counts as not set.
    """
    names = {prefix + k: k.replace(".", "_") for k in POLICY_KEYS}
    runs = conf.select("run_id").distinct()
    policy_rows = conf.where(F.col("conf_key").isin(*names))
    aggs = [
        F.max(
            F.when(F.col("conf_key") == full, F.struct(F.col("set_order").alias("o"), F.col("conf_value").alias("v")))
        )["v"].alias(short)
        for full, short in names.items()
    ]
    latest = policy_rows.groupBy("run_id").agg(*aggs)
    p = runs.join(latest, "run_id", "left")

    max_bytes = size_bytes(F.coalesce(F.col("rolling_maxFileSize"), F.lit(DEFAULT_MAX_FILE_SIZE)))
    min_bytes = size_bytes(F.coalesce(F.col("rolling_minFileSize"), F.lit(DEFAULT_MIN_FILE_SIZE)))
    enabled = F.col(DIR).isNotNull()
    size_ok = F.coalesce(max_bytes >= F.lit(MIN_VALID_MAX_FILE_BYTES), F.lit(False))
    interval = F.coalesce(interval_ms(F.col("rotation_interval")), F.lit(DEFAULT_INTERVAL_MS).cast("bigint"))
    return p.select(
        "run_id",
        enabled.alias("enabled"),
        F.col(DIR).alias("base_dir"),
        max_bytes.alias("max_file_bytes"),
        size_ok.alias("size_valid"),
        min_bytes.alias("min_file_bytes"),
        F.col("rolling_maxFilesToRetain").alias("max_files_to_retain"),
        F.coalesce(F.col("rolling_overwrite"), F.lit(DEFAULT_OVERWRITE)).alias("overwrite"),
        interval.alias("interval_ms"),
        (enabled & size_ok).alias("is_active"),
    )


def assign_run_directories(app_runs: DataFrame, policy: DataFrame, seed: str, length: int = 6) -> DataFrame:
    """A stable random-looking id and normalized directory for each run with logging on.

    The id is derived from a hash of the seed and the run's identity, so a
    retried task or a rerun with the same seed gives the same directory.
    """
    runs = app_runs.dropDuplicates(["run_id"]).select("run_id", "app_id", "attempt_id")
    on = policy.where(F.col("enabled")).select("run_id", "base_dir")
    j = runs.join(on, "run_id")
    new_id = run_directory_id(seed, F.col("run_id"), F.col("app_id"), F.col("attempt_id"), length)
    with_id = j.withColumn("new_run_id", new_id)
    run_dir = run_directory(F.col("base_dir"), F.col("new_run_id"))
    return with_id.select(
        "run_id",
        "app_id",
        "attempt_id",
        "new_run_id",
        run_dir.alias("run_dir"),
        run_dir.isNotNull().alias("is_valid"),
    )


def log_policy_violations(conf: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Settings in force that the mirror refuses or ignores, with their text and what is wrong with it.

    A bad size keeps a run's logging from starting; other bad values, and keys
    in the wrong case, are ignored.
    """
    key, value = F.col("conf_key"), F.col("conf_value")
    size = size_bytes(value)
    wrong = (
        F.when((key == prefix + MAX_FILE_SIZE) & size.isNull(), "unreadable_size")
        .when((key == prefix + MAX_FILE_SIZE) & (size < MIN_VALID_MAX_FILE_BYTES), "size_too_small")
        .when((key == prefix + ROTATION_INTERVAL) & ~interval_valid(value), "invalid_interval")
        .when((key == prefix + MAX_FILES_TO_RETAIN) & ~value.rlike(r"\A[0-9]*[1-9][0-9]*\z"), "invalid_retention")
    )
    lower = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    exact = [prefix + k for k in POLICY_KEYS]
    misspelt = ~key.isin(*exact) & lower(key).isin(*[k.lower() for k in exact])
    violation = F.when(misspelt, "wrong_case").otherwise(wrong)
    found = effective_conf(conf).where(value.isNotNull()).select("run_id", "conf_key", "conf_value", violation.alias("violation"))
    refused = F.col("violation").isin("unreadable_size", "size_too_small")
    return found.where(F.col("violation").isNotNull()).withColumn("effect", F.when(refused, "refused").otherwise("ignored"))
