"""Kept tables and the streaming mirror against their batch results, over several batches and a restart."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from eventlake.operators import tables
from eventlake.schemas import LISTENER_EVENTS, TABLE_SCHEMAS
from eventlake.streaming import segments as stream_segments
from eventlake.streaming import tables as stream_tables

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def event(run, app, seq, kind, text="", minutes=0):
    payload = f'{{"Event":"{kind}","Note":"{text}"}}'
    return run, app, None, seq, T0 + timedelta(minutes=minutes), kind, payload


@pytest.fixture(params=["", "file://"], ids=["path", "uri"])
def folder(request, tmp_path):
    return request.param + str(tmp_path)


def frame(spark, rows):
    columns = ["run_id", "app_id", "attempt_id", "seq", "arrival_ts", "event_type", "payload"]
    schema = ", ".join(f"{c} {LISTENER_EVENTS[c].dataType.simpleString()}" for c in columns)
    return spark.createDataFrame(rows, schema).select(*[f.name for f in LISTENER_EVENTS.fields])


def test_merges_add_up(spark, folder):
    first = frame(spark, [event("r1", "a", 1, "X"), event("r2", "b", 1, "X", minutes=5)])
    second = frame(spark, [event("r2", "b", 1, "Y", minutes=1), event("r2", "b", 2, "X"), event("r3", "c", 1, "X")])
    for batch in (first, second, second):
        tables.merge_batch(spark, batch, folder + "/t")
    got = {(r.run_id, r.seq, r.event_type) for r in tables.read_merged(spark, folder + "/t").collect()}
    assert got == {("r1", 1, "X"), ("r2", 1, "Y"), ("r2", 2, "X"), ("r3", 1, "X")}


def test_a_merge_writes_only_what_changes(spark, folder):
    # Made-up events; the copies of r1's event come to light from the last to the first.
    later, middle, first = ([event("r1", "a", 1, kind, minutes=m)] for kind, m in (("Z", 9), ("Y", 5), ("X", 1)))
    batches = [later + [event("r1", "a", n, "K") for n in range(2, 50)], middle, [event("r1", "a", 50, "K")], first, first, middle]
    for batch in batches:
        tables.merge_batch(spark, frame(spark, batch), folder + "/t")
    assert sorted((r.seq, r.event_type) for r in tables.read_merged(spark, folder + "/t").collect()) == [(1, "X")] + [(n, "K") for n in range(2, 51)]
    written = [spark.read.schema(LISTENER_EVENTS).parquet(f"{folder}/t/v{n:08d}").count() for n in range(1, len(batches) + 1)]
    assert written == [49, 1, 1, 1, 0, 0]


# Made-up events. r1 has two logs, of which only "a" is the run's own. Copies of a seq differ in kind.
# r2's own log has no event at all; r3 has only events that are never written.
BATCHES = [
    [
        event("r1", "a", 1, "X", "x" * 60),
        event("r1", "other", 1, "X"),
        event("r1", "a", 2, "SparkListenerTaskEnd", minutes=1),
        event("r1", "a", 2, "X", "a later copy", minutes=2),
        event("r3", "c", 1, "SparkListenerTaskStart"),
    ],
    [
        event("r1", "a", 2, "X", "a copy in a later batch", minutes=9),
        event("r1", "a", 3, "X", "y" * 60, minutes=3),
        event("r2", "stranger", 1, "X"),
    ],
    [event("r1", "a", 4, "SparkListenerApplicationEnd", minutes=4), event("r1", "a", 5, "X"), event("r2", "stranger", 2, "X", "z" * 300)],
]


def test_payloads_stay_out_of_the_pass_over_a_log(spark, tmp_path, monkeypatch):
    # Made-up events with long texts.
    pass_over = stream_segments._segment_log

    def without_texts(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        assert pdf.astype(str).map(len).to_numpy().max() < 200
        return pass_over(key, pdf)

    monkeypatch.setattr(stream_segments, "_segment_log", without_texts)
    runs = spark.createDataFrame([], TABLE_SCHEMAS["app_runs"])
    policy = spark.createDataFrame([("r1", True, 2500, 3_600_000)], "run_id string, is_active boolean, max_file_bytes long, interval_ms long")
    batches = [
        [event("r1", "a", n, "X", "y" * 1000) for n in (1, 2, 5)],
        [event("r1", "a", n, "X", "y" * 1000) for n in (2, 3, 6)],  # a repeat, a late row and a new one
    ]
    for i in (0, 1, 1):  # the second batch runs again
        out = stream_segments.segment_batch(frame(spark, batches[i]), runs, policy, str(tmp_path), i)
        got = sorted((r.seq, r.segment, r.kind) for r in out.collect() if len(r.payload) > 1000)
        assert got == [[(1, 1, "row"), (2, 1, "row"), (5, 2, "row")], [(3, 0, "late"), (6, 2, "row")]][i]


def test_ranges_of_taken_rows():
    ranges = stream_segments.add_ranges([[1, 3], [10, 12]], np.array([5, 4, 20, 9, 4]))
    assert ranges == [[1, 5], [9, 12], [20, 20]]
    assert stream_segments.taken_mask(ranges, np.array([0, 1, 5, 6, 9, 12, 13, 20, 21])).tolist() == [False, True, True, False, True, True, False, True, False]
    assert stream_segments.add_ranges([], np.array([], dtype=np.int64)) == []


def test_status_remembers_earlier_batches(spark, folder):
    for i, rows in enumerate(BATCHES[1:]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(folder + "/in")
        events = spark.readStream.schema(LISTENER_EVENTS).parquet(folder + "/in")
        stream_tables.start_status_stream(events, folder + "/status", folder + "/state").awaitTermination()
        stream_tables.start_volume_stream(events, folder + "/volume", folder + "/counted").awaitTermination()
    status = stream_tables.latest_table(spark, folder + "/status", stream_tables.STATUS_SCHEMA)
    assert {(r.run_id, r.events, r.status) for r in status.collect()} == {("r1", 4, "ended"), ("r2", 2, "running")}
    volume = {(r.window_start.hour, r.event_type): r.events for r in stream_tables.hourly_volume(spark, folder + "/volume").collect()}
    assert sum(volume.values()) == 6 and volume == {(0, "X"): 5, (0, "SparkListenerApplicationEnd"): 1}


def test_hourly_volume_counts_the_copy_that_is_kept(spark, folder):
    # The copies of r1's events differ in kind or hour; the earliest one counts, whichever batch brings it.
    batches = [
        [event("r1", "a", 1, "late", minutes=70), event("r1", "a", 2, "b", minutes=5), event("r1", "a", 3, "c")],
        [event("r1", "a", 1, "early", minutes=10), event("r1", "a", 2, "a", minutes=5), event("r1", "a", 3, "c", minutes=90), event("r1", "a", 4, "c", minutes=61)],
    ]
    for rows in batches:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(folder + "/in")
        stream_tables.start_volume_stream(spark.readStream.schema(LISTENER_EVENTS).parquet(folder + "/in"), folder + "/volume", folder + "/counted").awaitTermination()
    got = {(r.window_start.hour, r.window_end.hour, r.event_type): r.events for r in stream_tables.hourly_volume(spark, folder + "/volume").collect()}
    assert got == {(0, 1, "early"): 1, (0, 1, "a"): 1, (0, 1, "c"): 1, (1, 2, "c"): 1}
