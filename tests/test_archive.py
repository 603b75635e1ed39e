"""Stored logs with their job ends put back, and packed into one file each. All logs are made up for the test."""

import json
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from eventlake.operators import archive

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def store(spark, folder, files, others=(), unread=()):
    """Write the line and listing tables of a store with these files, and of objects without lines."""
    lines = [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text)]
    sizes = {path: sum(len(line.encode()) + 1 for line in text) for path, text in files.items()} | {p: 0 for p in others} | {p: 9 for p in unread}
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{folder}/log_file_lines.parquet")
    listing = [(path, size, T0) for path, size in sizes.items()]
    spark.createDataFrame(listing, "path string, size_bytes long, modified_ts timestamp").write.parquet(f"{folder}/storage_listing.parquet")


def start(job, *stages):
    return json.dumps({"Event": "SparkListenerJobStart", "Job ID": job, "Stage IDs": stages})


def end(job, ms):
    return json.dumps({"Event": "SparkListenerJobEnd", "Job ID": job, "Completion Time": ms})


def stage(number, ms, reason=None):
    info = {"Stage ID": number, "Completion Time": ms} | ({"Failure Reason": reason} if reason else {})
    return json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": info})


DONE = [
    stage(2, 1), start(0, 1, 2), start(1, 2), stage(1, 5, "lost"), stage(2, 7), stage(2, 8),  # jobs 0 and 1 end with stage 2
    start(2, 3, 4), stage(3, 9, "lost"), stage(3, 10), stage(4, 11, "bad"), stage(4, 12, "worse"),  # stage 3 recovered, stage 4 never did
    start(3, 5), stage(5, 13), end(3, 14), end(3, 15), start(4), start(5, 6), "{broken", start("6", 2), start(0, 9),
]
OPEN = [start(0, 1), stage(1, 5, "lost"), start(1, 2), stage(2, 6)]


@pytest.mark.parametrize("lines", [["a"], ["a", "b", "c"], ["b", "a"], []])
def test_a_changed_archive_is_noticed(spark, lines):
    placed = spark.createDataFrame([("p", 1, "a"), ("p", 2, "b"), ("q", None, "")], "path string, seq long, payload string")
    written = spark.createDataFrame([("p", i + 1, line) for i, line in enumerate(lines)], "path string, line_no long, line string")
    assert [r.path for r in archive.differing_files(placed, written).collect()] == ["p"]
    assert archive.differing_files(placed, spark.createDataFrame([("p", 1, "a"), ("p", 2, "b")], written.schema)).isEmpty()
