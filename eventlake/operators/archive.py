"""Finished stored logs packed into one file each: which logs are ready, their lines, and what the new files replace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.stored import ACCEPTED_CODECS, STATUS_NAME, log_status, path_parts, with_path_parts


def archive_states(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``log_dir, run_id, log_name, status, source_files`` of every log with segment files.

    A log is ``open`` without a final status marker. It is ``unreadable`` when one of its files has a
    codec that can't be read, or is listed with content but has no lines. Otherwise it can be ``archived``.
    """
    read = lines.select(F.col("file_path").alias("path"), F.lit(True).alias("has_lines"), F.lit(None).cast("long").alias("size_bytes")).distinct()
    listed = listing.select("path", F.lit(False).alias("has_lines"), "size_bytes")
    files = read.unionByName(listed).groupBy("path").agg(F.max("has_lines").alias("has_lines"), F.max("size_bytes").alias("size_bytes"))
    files = with_path_parts(files, "path").where(F.col("segment_number").isNotNull())
    unread = ~F.col("has_lines") & (F.col("size_bytes") > 0)
    unreadable = F.coalesce(~F.col("codec").isin(ACCEPTED_CODECS), F.lit(False)) | F.coalesce(unread, F.lit(False))
    logs = files.groupBy("log_dir", "run_id", "log_name").agg(F.count("*").alias("source_files"), F.max(unreadable).alias("unreadable"))
    status = F.when(~F.coalesce("is_complete", F.lit(False)), "open").when(F.col("unreadable"), "unreadable").otherwise("archived")
    return logs.join(log_status(listing), "log_dir", "left").select("log_dir", "run_id", "log_name", status.alias("status"), "source_files")


def archive_rows(rows: DataFrame, states: DataFrame, base: str) -> DataFrame:
    """The rows of logs that can be archived, each log placed as one segment in a folder of its own.

    Logs of equal names may lie under different bases, so the folder is named for the whole old path.
    A log without lines keeps one row without a ``seq``, so that it gets its empty file.
    """
    ready = states.where(F.col("status") == "archived").select(F.col("log_dir").alias("source_dir"), "run_id", F.col("log_name").alias("source_name"))
    lines = rows.select(path_parts(F.col("file_path"))["log_dir"].alias("source_dir"), "seq", F.coalesce("payload", F.lit("")).alias("payload"))
    folder = F.concat(F.lit(base.rstrip("/") + "/"), F.sha2("source_dir", 256), F.lit("/"), "run_id", F.lit("/"))
    none = F.lit(None).cast("string")
    return ready.join(lines, "source_dir", "left").withColumns(
        {"run_dir": folder, "app_id": none, "attempt_id": none, "segment": F.lit(1), "is_complete": F.lit(True)}
    )


def differing_files(placed: DataFrame, written: DataFrame) -> DataFrame:
    """Paths of archived files that don't hold exactly the lines placed in them, in order.

    ``written`` has the lines found in the files: ``path, line_no, line``.
    """
    digest = lambda text: F.unhex(F.sha2(text, 256))
    source = placed.where(F.col("seq").isNotNull()).select("path", F.col("seq").alias("line_no"), digest("payload").alias("expected"))
    found = written.select("path", "line_no", digest("line").alias("found"))
    both = source.join(found, ["path", "line_no"], "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found"))).select("path").distinct()


def replaced_objects(lines: DataFrame, listing: DataFrame, states: DataFrame) -> DataFrame:
    """``path, log_dir`` of the segment files and status markers of archived logs. Stray objects are not among them."""
    paths = lines.select(F.col("file_path").alias("path")).union(listing.select("path")).distinct()
    own = F.col("segment_number").isNotNull() | F.col("file_name").rlike(STATUS_NAME)
    archived = states.where(F.col("status") == "archived").select("log_dir")
    return with_path_parts(paths, "path").where(own).join(archived, "log_dir", "left_semi").select("path", "log_dir")


def archive_report(states: DataFrame, placed: DataFrame) -> DataFrame:
    """What became of every log, with the lines and uncompressed bytes of its archived file."""
    size = F.sum(F.when(F.col("seq").isNotNull(), F.octet_length("payload") + 1))
    files = placed.groupBy(F.col("source_dir").alias("log_dir")).agg(F.count("seq").alias("rows"), size.alias("bytes"), F.first("path").alias("path"))
    none = F.lit(0).cast("long")
    return states.join(files, "log_dir", "left").select(
        "log_dir", "run_id", "status", "source_files", F.coalesce("rows", none).alias("rows"), F.coalesce("bytes", none).alias("bytes"), "path"
    )
