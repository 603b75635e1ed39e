"""Stored logs read and copied as streams: files in any order, a restart after each, nothing lost or repeated."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventlake.operators import stored
from eventlake.streaming import mirror

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
# Made-up logs: "a" is complete, "b" in progress, "c" has no start event and no marker.
START = '{{"Event":"SparkListenerApplicationStart","App ID":"{}"}}'
FILES = {
    "s/r1/eventlog_v2_a/events_1_a": ['{"Event":"X"}', "half a li"],
    "s/r1/eventlog_v2_a/events_2_a": [START.format("A"), '{"Event":"Y"}'],
    "s/r1/eventlog_v2_a/events_10_a": ['{"Event":"Z"}'],
    "s/r2/eventlog_v2_b/events_1_b": [START.format("B")],
    "s/r2/eventlog_v2_b/events_2_b": ['{"Event":"X"}'],
    "s/r2/eventlog_v2_c/events_1_c": ['{"Event":"X"}'],
    "s/r2/eventlog_v2_c/events_1_c.lz4": ["not text"],
}
OPEN = "s/r2/eventlog_v2_b/events_2_b"
MARKERS = ["s/r1/eventlog_v2_a/appstatus_a", "s/r2/eventlog_v2_b/appstatus_b.inprogress"]


def tables(spark):
    lines = [(path, i + 1, line) for path, text in FILES.items() for i, line in enumerate(text)]
    listing = [(path, 1, T0) for path in [*FILES, *MARKERS]]
    return (
        spark.createDataFrame(lines, "file_path string, line_no long, line string").coalesce(1),
        spark.createDataFrame(listing, "path string, size_bytes long, modified_ts timestamp"),
    )


def run(spark, source, schema, start, folder):
    start(spark.readStream.schema(schema).parquet(source), folder + "/out", folder + "/state").awaitTermination()


def test_copied_logs_have_the_same_lines(spark, tmp_path):
    lines, listing = tables(spark)
    folder = f"file://{tmp_path}"
    rows = stored.load_stored_logs(lines, listing).withColumn("source_name", stored.path_parts(F.col("file_path"))["log_name"])
    rows = rows.withColumn("run_dir", F.concat(F.lit(f"{folder}/copy/"), "run_id", F.lit("/"))).coalesce(1)
    for part in (F.col("seq") <= 2, F.col("seq") > 2):
        rows.where(part).write.mode("append").parquet(folder + "/in")
        run(spark, folder + "/in", rows.schema, mirror.start_copy_stream, folder)
    manifest = mirror.finish(spark, folder + "/out", None).collect()
    readable = {path: text for path, text in FILES.items() if not path.endswith(".lz4")}
    assert len(manifest) == len(readable)
    for path, text in readable.items():
        copy = tmp_path / "copy" / path.removeprefix("s/")
        assert copy.read_text() == "".join(line + "\n" for line in text)
    names = {p.name for p in (tmp_path / "copy").glob("*/*/appstatus_*")}
    assert names == {"appstatus_a", "appstatus_b.inprogress", "appstatus_c.inprogress"}
