"""Jobs over the configuration table: effective settings, intervals, policies, run directories."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import policy
from eventlake.plans.session import new_work_dir
from eventlake.sources.store import create_directories
from eventlake.sources.tables import Tables

DEFAULT_SEED = "eventlake"


def effective_conf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.effective_conf(Tables(spark, tables_dir).conf_entries)


def normalize_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.normalize_intervals(Tables(spark, tables_dir).conf_entries)


def resolve_log_policy(spark: SparkSession, tables_dir: str, prefix: str = policy.DEFAULT_PREFIX) -> DataFrame:
    return policy.resolve_log_policy(Tables(spark, tables_dir).conf_entries, prefix)


def assign_run_directories(
    spark: SparkSession,
    tables_dir: str,
    seed: str = DEFAULT_SEED,
    length: int = 6,
    store_root: str | None = None,
    create: bool = True,
) -> DataFrame:
    """Run directories of the runs with logging on; with ``create``, each valid one is made.

    Directories that the store refuses are kept in a table, which a warning names.

    ``store_root`` places the store's URIs under a folder (a fresh one under the
    shared checkpoint folder by default), since the bases name remote stores.
    """
    t = Tables(spark, tables_dir)
    pol = policy.resolve_log_policy(t.conf_entries)
    dirs = policy.assign_run_directories(t.app_runs, pol, seed, length)
    if create:
        root = store_root or new_work_dir(spark, "store")
        refused = create_directories(dirs.where(F.col("is_valid")), "run_dir", new_work_dir(spark, "refused-directories"), root)
        if not refused.isEmpty():
            warnings.warn(f"The store refused {refused.count()} run directories: {refused.inputFiles()[0]}")
    return dirs


def log_policy_violations(spark: SparkSession, tables_dir: str, prefix: str = policy.DEFAULT_PREFIX) -> DataFrame:
    """Mirror settings that are refused or ignored, so that runs' configurations can be put right."""
    return policy.log_policy_violations(Tables(spark, tables_dir).conf_entries, prefix)
