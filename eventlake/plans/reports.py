"""Jobs that report on captured logs: capture quality, stages, executors, runs, settings and SQL.

Each job reads the captured tables, collapses re-deliveries where its
question is about events rather than deliveries, builds the typed tables it
needs from the same deduplicated events, and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import apps, capacity, capture, diagnosis, executions, executors, models, policy, quality, stages, tasks, typed
from eventlake.plans.session import cut_lineage
from eventlake.sources.tables import Tables


class Captured:
    """The deduplicated captured events of one tables folder and the typed tables over them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = Tables(spark, tables_dir)
        self.raw = self.tables.listener_events
        self.events = typed.classify(capture.dedupe_events(self.raw))

    def typed(self, name: str) -> DataFrame:
        return typed.TYPED_TABLES[name](self.events)


def event_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_kind_counts(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def seq_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.seq_gap_report(Tables(spark, tables_dir).listener_events)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(Tables(spark, tables_dir).listener_events)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def bad_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bad_event_summary(capture.with_bad_reason(Tables(spark, tables_dir).listener_events))


def payload_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_size_histogram(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def hourly_active_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hourly_active_runs(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def open_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.open_log_report(Tables(spark, tables_dir).listener_events)


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_durations(Captured(spark, tables_dir).typed("stage_events"))


def slowest_stages_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.slowest_stages(stages.stage_durations(Captured(spark, tables_dir).typed("stage_events")), 10)


def stage_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_failure_reasons(Captured(spark, tables_dir).typed("stage_events"))


def stage_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_retries(Captured(spark, tables_dir).typed("stage_events"))


def stage_outcomes_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return stages.stage_outcomes_per_app(c.typed("stage_events"), capture.log_ends(c.raw))


def stage_accumulable_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_accumulable_totals(Captured(spark, tables_dir).typed("stage_events"))


def shuffle_spill_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.shuffle_spill_per_app(Captured(spark, tables_dir).typed("stage_events"))


def executor_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executors.executor_lifetimes(Captured(spark, tables_dir).typed("executor_events"))


def executor_core_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    lifetimes = executors.executor_lifetimes(c.typed("executor_events"))
    ends = executors.log_end_times(c.typed("application_events"), c.events)
    return executors.executor_core_hours(lifetimes, ends)


def peak_concurrent_executors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executors.peak_concurrent_executors(
        executors.executor_lifetimes(Captured(spark, tables_dir).typed("executor_events"))
    )


def executor_removal_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    ev = c.typed("executor_events")
    return executors.executor_removal_reasons(ev, executors.executor_lifetimes(ev))


def exclusion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executors.exclusion_episodes(Captured(spark, tables_dir).typed("executor_exclusions"))


def host_exclusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return executors.host_exclusion_counts(c.typed("node_exclusions"), c.typed("stage_exclusions"))


def unschedulable_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return executors.unschedulable_waits(c.typed("unschedulable_task_sets"), c.events)


def app_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return apps.app_run_summary(c.tables.app_runs, c.raw, c.typed("application_events"), c.typed("job_starts"))


def app_attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_attempt_history(app_run_summary(spark, tables_dir))


def user_submission_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.user_submission_sessions(Tables(spark, tables_dir).app_runs)


def config_drift_by_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return apps.config_drift_by_app_name(t.app_runs, policy.effective_conf(t.conf_entries))


def secret_exposure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.secret_exposure_audit(Captured(spark, tables_dir).events)


def scheduler_pool_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.scheduler_pool_usage(Captured(spark, tables_dir).events)


def sql_jobs_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.sql_jobs_rollup(Captured(spark, tables_dir).typed("job_starts"))


def cached_block_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return apps.cached_block_footprint(c.typed("block_updates"), c.typed("rdd_unpersists"))


def executor_memory_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.executor_memory_timeline(Captured(spark, tables_dir).typed("block_updates"))


def gpu_profile_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return apps.gpu_profile_usage(c.typed("resource_profiles"), c.typed("executor_events"))


def approx_stage_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    durations = stages.stage_durations(Captured(spark, tables_dir).typed("stage_events"))
    return stages.approx_stage_duration_quantiles(durations)


def approx_distinct_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executors.approx_distinct_hosts_per_day(Captured(spark, tables_dir).typed("executor_events"))


def heavy_hitter_event_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.heavy_hitter_event_kinds(capture.dedupe_events(Tables(spark, tables_dir).listener_events))


def stage_duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_duration_outliers(stages.stage_durations(Captured(spark, tables_dir).typed("stage_events")))


def job_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captured(spark, tables_dir)
    return executions.job_critical_path(c.events, stages.stage_durations(c.typed("stage_events")))


def sql_execution_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executions.sql_execution_durations(Captured(spark, tables_dir).typed("other_events"))


def sql_plan_operator_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executions.sql_plan_operator_counts(Captured(spark, tables_dir).typed("other_events"))


def streaming_batch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executions.streaming_batch_progress(Captured(spark, tables_dir).typed("other_events"))


def streaming_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    progress = executions.streaming_batch_progress(Captured(spark, tables_dir).typed("other_events"))
    return executions.streaming_throughput_hourly(progress)


def _log_features(events: DataFrame) -> DataFrame:
    """Per-log features, checkpointed: model fitting passes over them many times."""
    return cut_lineage(models.log_features(events, typed.stage_events(events), typed.executor_events(events)))


def app_workload_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Workload family of each application log, with the run's application name."""
    c = Captured(spark, tables_dir)
    clusters = models.workload_clusters(_log_features(c.events), k)
    names = apps.distinct_runs(c.tables.app_runs).select("run_id", "app_name")
    return clusters.join(names, "run_id", "left")


def app_failure_model(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """Failure probability of every log from its first ``minutes``, by a model trained on ended logs' exit codes."""
    events = Tables(spark, tables_dir).listener_events
    return models.failure_model(_log_features(models.opening_events(events, minutes)), models.exit_codes(events))


def stage_task_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly the tasks of each stage attempt ran, and which one held it up."""
    c = Captured(spark, tables_dir)
    return tasks.stage_task_skew(tasks.task_ends(c.events), stages.stage_durations(c.typed("stage_events")))


def executor_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core time that each executor held, and how much of it its tasks used."""
    c = Captured(spark, tables_dir)
    ends = executors.log_end_times(c.typed("application_events"), c.events)
    return tasks.executor_utilization(executors.executor_lifetimes(c.typed("executor_events")), ends, tasks.task_ends(c.events))


def failed_run_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each failed run never recovered from."""
    c = Captured(spark, tables_dir)
    summary = apps.app_run_summary(c.tables.app_runs, c.raw, c.typed("application_events"), c.typed("job_starts"))
    return diagnosis.failed_run_diagnosis(summary, quality.open_log_report(c.raw), c.typed("stage_events"), c.typed("executor_events"))


def run_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful run compared with all earlier ones of its application."""
    c = Captured(spark, tables_dir)
    summary = apps.app_run_summary(c.tables.app_runs, c.raw, c.typed("application_events"), c.typed("job_starts"))
    # Complete runs have an id. With the same said of stages, both parts need the same events, which Spark then deduplicates once.
    stage_rows = c.typed("stage_events").where(F.col("run_id").isNotNull())
    return diagnosis.run_regressions(summary, stages.shuffle_spill_per_app(stage_rows))


def cluster_cores_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executor cores that all applications together held in each hour, on average and at the peak."""
    c = Captured(spark, tables_dir)
    ends = executors.log_end_times(c.typed("application_events"), c.events)
    held = capacity.held_executors(executors.executor_lifetimes(c.typed("executor_events")), ends)
    return capacity.cluster_cores_timeline(cut_lineage(held))


def executor_memory_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executor memory that each application asks for, and the most that its executors used."""
    c = Captured(spark, tables_dir)
    return capacity.executor_memory_headroom(c.typed("stage_executor_metrics"), apps.distinct_runs(c.tables.app_runs), c.tables.conf_entries)


def sql_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plans that each repeated query ran with, when, and how fast."""
    c = Captured(spark, tables_dir)
    return executions.sql_plan_history(c.typed("other_events"), apps.distinct_runs(c.tables.app_runs))
