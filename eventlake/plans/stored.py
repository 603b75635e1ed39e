"""Jobs over stored event logs and the object listing of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import policy, stored
from eventlake.plans.session import new_work_dir
from eventlake.sources.tables import Tables


def load_stored_logs(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Every readable stored log as one ordered event table.

    Files compressed with a codec that cannot be read as text are never
    loaded; they are written as a report to ``rejected_path`` (a fresh folder
    under the shared checkpoint folder by default).
    """
    t = Tables(spark, tables_dir)
    lines, listing = t.log_file_lines, t.storage_listing
    target = rejected_path or new_work_dir(spark, "rejected-files")
    stored.rejected_files(lines, listing).write.mode("overwrite").parquet(target)
    return stored.load_stored_logs(lines, listing)


def retain_latest_segments(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Rows of each stored log's ``n`` newest segments; ``None`` keeps every segment."""
    t = Tables(spark, tables_dir)
    return stored.retain_latest_segments(stored.load_stored_logs(t.log_file_lines, t.storage_listing), n)


def enforce_retention(spark: SparkSession, tables_dir: str, deletions_path: str | None = None) -> DataFrame:
    """The segment files to delete under each run's retention setting, written as a table and read back."""
    t = Tables(spark, tables_dir)
    deletions = stored.retention_deletions(t.storage_listing, policy.resolve_log_policy(t.conf_entries))
    target = deletions_path or new_work_dir(spark, "retention-deletions")
    deletions.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def listing_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stored.listing_consistency_check(t.log_file_lines, t.storage_listing)


def storage_usage_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.storage_usage_per_run(Tables(spark, tables_dir).storage_listing)


def orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.orphan_objects(Tables(spark, tables_dir).storage_listing)


def segment_numbering_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.segment_numbering_gaps(Tables(spark, tables_dir).storage_listing)
