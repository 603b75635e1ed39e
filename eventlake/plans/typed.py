"""Jobs that expose each family of listener events as a typed table.

Each reads the captured events, collapses re-deliveries (one row per log and
position) and parses only the payloads of its own kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import capture, typed
from eventlake.sources.tables import Tables


def captured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated captured events with the payload's own event name."""
    return typed.classify(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def application_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.application_events(captured(spark, tables_dir))


def job_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.job_starts(captured(spark, tables_dir))


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.stage_events(captured(spark, tables_dir))


def stage_executor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.stage_executor_metrics(captured(spark, tables_dir))


def environment_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.environment_properties(captured(spark, tables_dir))


def executor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.executor_events(captured(spark, tables_dir))


def block_manager_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.block_manager_events(captured(spark, tables_dir))


def block_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.block_updates(captured(spark, tables_dir))


def rdd_unpersists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.rdd_unpersists(captured(spark, tables_dir))


def executor_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.executor_exclusions(captured(spark, tables_dir))


def node_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.node_exclusions(captured(spark, tables_dir))


def stage_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.stage_exclusions(captured(spark, tables_dir))


def unschedulable_task_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.unschedulable_task_sets(captured(spark, tables_dir))


def resource_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.resource_profiles(captured(spark, tables_dir))


def other_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.other_events(captured(spark, tables_dir))
