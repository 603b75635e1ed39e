"""Stored event logs: load them as ordered event tables, check the store, plan retention.

A stored log is one directory ``<base>/<run_id>/eventlog_v2_<name>/`` holding
segment files ``events_<n>_<name>[.<codec>]`` and a status marker
``appstatus_<name>[.inprogress]``. Inputs are a table of file lines
(``file_path``, ``line_no``, ``line``) and an object listing (``path``,
``size_bytes``, ``modified_ts``).

Line order is rebuilt without a window over a whole log: a line's position is
its rank within its file (files are bounded by the segment size) plus the
number of lines in the log's earlier segments, which comes from a small
per-file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.json import STRICT, judge_payloads, variant_string
from eventlake.operators.typed import named
from eventlake.plans.session import saved

# <base>/<run_id>/eventlog_v2_<name>/<file>
LOG_PATH = r"\A(.*)/([^/]+)/(eventlog_v2_([^/]+))/([^/]+)\z"
SEGMENT_NAME = r"\Aevents_([0-9]+)_([^.]+)(?:\.([A-Za-z0-9]+))?\z"
ACCEPTED_CODECS = ["zstd"]
REJECTED_CODECS = ["lz4", "lzf", "snappy"]
STATUS_NAME = r"\Aappstatus_([^/]+?)(\.inprogress)?\z"

STORED_COLUMNS = [
    "run_id", "app_id", "attempt_id", "segment", "seq", "arrival_ts", "event_type", "payload", "is_complete", "file_path",
]


def path_parts(path: Column) -> dict[str, Column]:
    """Run id, log directory, log name and file name of an object path; null parts outside a log."""
    ok = F.coalesce(path.rlike(LOG_PATH), F.lit(False))

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(path, LOG_PATH, i))

    return {
        "run_id": part(2),
        "log_dir": F.when(ok, F.regexp_extract(path, r"(?s)\A(.*)/[^/]+\z", 1)),
        "log_name": part(4),
        "file_name": part(5),
    }


def segment_info(file_name: Column, log_name: Column) -> dict[str, Column]:
    """Segment number and codec of a file named for its log, else nulls."""
    ok = F.coalesce(file_name.rlike(SEGMENT_NAME), F.lit(False)) & (
        F.regexp_extract(file_name, SEGMENT_NAME, 2) == log_name
    )
    codec = F.regexp_extract(file_name, SEGMENT_NAME, 3)
    return {
        "segment_number": F.when(ok, F.regexp_extract(file_name, SEGMENT_NAME, 1).try_cast("int")),
        "codec": F.when(ok, F.when(codec == "", F.lit(None)).otherwise(codec)),
    }


def with_path_parts(df: DataFrame, path_col: str) -> DataFrame:
    parts = path_parts(F.col(path_col))
    out = df.select("*", *[c.alias(k) for k, c in parts.items()])
    seg = segment_info(F.col("file_name"), F.col("log_name"))
    return out.select("*", *[c.alias(k) for k, c in seg.items()])


def segment_files(listing: DataFrame) -> DataFrame:
    """Listed segment files: path, run, log directory, segment number, codec, size."""
    parts = with_path_parts(listing, "path")
    return parts.where(F.col("segment_number").isNotNull())


def rejected_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Segment files whose codec cannot be decoded as text (lz4, lzf, snappy), from lines or the listing."""
    paths = lines.select(F.col("file_path").alias("path")).distinct().unionByName(listing.select("path")).distinct()
    parts = with_path_parts(paths, "path")
    return parts.where(F.col("codec").isin(*REJECTED_CODECS)).select("path", "run_id", "log_dir", "codec")


def log_status(listing: DataFrame) -> DataFrame:
    """Per log directory: whether it holds a closed status marker."""
    parts = with_path_parts(listing, "path")
    m = F.regexp_extract(F.col("file_name"), STATUS_NAME, 2)
    is_marker = F.coalesce(F.col("file_name").rlike(STATUS_NAME), F.lit(False))
    return (
        parts.where(is_marker & F.col("log_dir").isNotNull())
        .groupBy("log_dir")
        .agg(F.max(m == "").alias("is_complete"))
    )


def load_stored_logs(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every line of every readable segment file as one ordered event table per log."""
    # Paths are taken apart once for each file. If these small tables weren't saved, it would be done for every line:
    # Spark moves a condition on a path to wherever the path comes from.
    files = with_path_parts(saved(lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")), "log-files"), "file_path")
    accepted = files.where(
        F.col("segment_number").isNotNull() & (F.col("codec").isNull() | F.col("codec").isin(*ACCEPTED_CODECS))
    )
    before = Window.partitionBy("log_dir").orderBy("segment_number", "file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    offsets = saved(accepted.select("file_path", "run_id", "log_dir", F.col("segment_number").alias("segment"), offset), "line-offsets")
    in_file = Window.partitionBy("file_path").orderBy("line_no")
    ranked = lines.select("file_path", F.col("line").alias("payload"), F.row_number().over(in_file).alias("pos"))

    start = F.from_json("payload", "`App ID` variant, `App Attempt ID` variant", STRICT)
    ids = F.struct(
        (F.col("offset") + F.col("pos")).alias("seq"),
        variant_string(start["App ID"]).alias("app_id"),
        variant_string(start["App Attempt ID"]).alias("attempt_id"),
    )
    starts = named(ranked, ["SparkListenerApplicationStart"])
    identity = starts.join(offsets, "file_path").groupBy("log_dir").agg(F.min(ids).alias("f")).select("log_dir", "f.app_id", "f.attempt_id")
    # What is known of a log goes to its files first, so lines stay dealt out by file.
    known = offsets.join(identity, "log_dir", "left").join(log_status(listing), "log_dir", "left").drop("log_dir")
    positioned = ranked.join(known, "file_path").withColumn("seq", (F.col("offset") + F.col("pos")).cast("bigint"))
    out = judge_payloads(positioned).drop("reason").withColumnRenamed("event_name", "event_type")
    return out.select(
        "run_id",
        "app_id",
        "attempt_id",
        F.col("segment").cast("int").alias("segment"),
        "seq",
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        "event_type",
        "payload",
        F.coalesce(F.col("is_complete"), F.lit(False)).alias("is_complete"),
        "file_path",
    )


def retain_latest_segments(stored: DataFrame, n: int | None = None) -> DataFrame:
    """Rows of each stored log's ``n`` newest segments; every row when ``n`` is None.

    Segments are ranked on the small table of distinct (log, segment) pairs,
    then kept by a join, so a log's rows are never sorted together.
    """
    if n is None:
        return stored
    if n < 1:
        raise ValueError("n must be a positive integer or None")
    with_dir = stored.withColumn("_log_dir", path_parts(F.col("file_path"))["log_dir"])
    segs = with_dir.select("_log_dir", "segment").distinct()
    newest = Window.partitionBy("_log_dir").orderBy(F.desc("segment"))
    keep = segs.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n).drop("_r")
    return with_dir.join(keep, ["_log_dir", "segment"], "left_semi").select(*STORED_COLUMNS)


def retention_deletions(listing: DataFrame, policy: DataFrame) -> DataFrame:
    """Segment files beyond each log's retention count, from the run's policy."""
    files = segment_files(listing)
    limit_text = F.col("max_files_to_retain")
    limit = F.when(F.coalesce(limit_text.rlike(r"\A[0-9]+\z"), F.lit(False)), limit_text.try_cast("int"))
    limits = policy.select("run_id", limit.alias("keep")).where(F.col("keep") > 0)
    j = files.join(limits, "run_id")
    newest = Window.partitionBy("log_dir").orderBy(F.desc("segment_number"))
    ranked = j.withColumn("_r", F.dense_rank().over(newest))
    return ranked.where(F.col("_r") > F.col("keep")).select(
        "path", "run_id", F.col("segment_number").alias("segment"), "size_bytes"
    )


def listing_consistency_check(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Files listed but never read, read but never listed, or of another size than listed."""
    listed = with_path_parts(listing, "path")
    listed = listed.where(
        F.col("log_name").isNotNull() & F.coalesce(F.col("file_name").rlike(r"\Aevents_[0-9]+_"), F.lit(False))
    ).select("path", F.col("size_bytes").alias("listed_bytes"))
    read = lines.groupBy(F.col("file_path").alias("path")).agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("read_bytes")
    )
    j = listed.join(read, "path", "full")
    issue = (
        F.when(F.col("listed_bytes").isNull(), F.lit("not_listed"))
        .when(F.col("read_bytes").isNull() & (F.col("listed_bytes") > 0), F.lit("empty_or_unread"))
        .when(F.col("read_bytes").isNotNull() & (F.col("read_bytes") != F.col("listed_bytes")), F.lit("size_mismatch"))
    )
    return j.select("path", "listed_bytes", "read_bytes", issue.alias("issue")).where(F.col("issue").isNotNull())


def storage_usage_per_run(listing: DataFrame) -> DataFrame:
    """Per run directory: logs, objects, segment files, bytes and logs still in progress.

    A run directory is the level above an ``eventlog_v2_`` level anywhere in the path.
    """
    level = r"\A(.*)/([^/]+)/(eventlog_v2_[^/]+)(/.*)?\z"
    in_log = listing.where(F.coalesce(F.col("path").rlike(level), F.lit(False)))
    rest = F.regexp_extract("path", level, 4)
    name = F.regexp_extract("path", r"([^/]+)\z", 1)
    direct = F.regexp_extract(rest, r"\A/([^/]+)\z", 1)
    rows = in_log.select(
        F.regexp_extract("path", level, 2).alias("run_id"),
        F.concat(F.regexp_extract("path", level, 1), F.lit("/"), F.regexp_extract("path", level, 2), F.lit("/"),
                 F.regexp_extract("path", level, 3)).alias("log"),
        "size_bytes",
        (F.coalesce(direct.rlike(r"\Aevents_[0-9]+_"), F.lit(False))).alias("is_segment"),
        (name.startswith("appstatus_") & name.endswith(".inprogress")).alias("in_progress"),
    )
    return rows.groupBy("run_id").agg(
        F.count_distinct("log").alias("logs"),
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("is_segment"), 1)).alias("segment_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(F.col("is_segment"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("segment_bytes"),
        F.count_distinct(F.when(F.col("in_progress"), F.col("log"))).alias("in_progress_logs"),
    )


def orphan_objects(listing: DataFrame) -> DataFrame:
    """Objects that are neither segment files nor status markers of a log directory, classified."""
    parts = with_path_parts(listing, "path")
    positive = F.regexp_extract(F.col("file_name"), SEGMENT_NAME, 1).try_cast("decimal(38,0)") > 0
    is_segment = (
        F.coalesce(F.col("file_name").rlike(SEGMENT_NAME), F.lit(False))
        & (F.regexp_extract(F.col("file_name"), SEGMENT_NAME, 2) == F.col("log_name"))
        & F.coalesce(positive, F.lit(False))
    )
    marker = F.coalesce(F.col("file_name").rlike(STATUS_NAME), F.lit(False)) & (
        F.regexp_extract(F.col("file_name"), STATUS_NAME, 1) == F.col("log_name")
    )
    expected = F.col("log_name").isNotNull() & (is_segment | marker)
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    kind = (
        F.when(name.endswith(".crc"), F.lit("checksum"))
        .when(name.startswith("_tmp_") | name.endswith(".tmp"), F.lit("temporary"))
        .when(name == "_SUCCESS", F.lit("marker"))
        .otherwise(F.lit("other"))
    )
    return parts.where(~F.coalesce(expected, F.lit(False))).select("path", "size_bytes", kind.alias("kind"))


def segment_numbering_gaps(listing: DataFrame) -> DataFrame:
    """Segment numbers missing in stored logs, between 1 and each log's largest number.

    Gaps are found between consecutive present numbers, and only the missing
    numbers themselves are generated, so the work follows the output size.
    """
    files = segment_files(listing).select("log_dir", F.col("segment_number").alias("n")).distinct()
    files = files.where(F.col("n") >= 1)
    with_zero = files.unionByName(files.select("log_dir").distinct().withColumn("n", F.lit(0)))
    w = Window.partitionBy("log_dir").orderBy("n")
    pairs = with_zero.select("log_dir", F.lag("n").over(w).alias("prev"), "n")
    top = files.groupBy("log_dir").agg(F.max("n").alias("max_segment"))
    gaps = pairs.where(F.col("prev").isNotNull() & (F.col("n") > F.col("prev") + 1))
    missing = gaps.select("log_dir", F.explode(F.sequence(F.col("prev") + 1, F.col("n") - 1)).alias("missing_segment"))
    return missing.join(top, "log_dir").select(
        "log_dir", F.col("missing_segment").cast("int").alias("missing_segment"), F.col("max_segment").cast("int")
    )
