"""Capture operators on small hand-made logs, including odd rows."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlake.operators import capture, typed

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
SCHEMA = "run_id string, app_id string, attempt_id string, seq long, arrival_ts timestamp, event_type string, payload string"


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_dedupe_keeps_first_by_arrival_then_payload_and_counts_copies(spark):
    rows = [
        ("r1", "a", None, 1, T0 + timedelta(seconds=5), "X", '{"Event":"X","n":2}'),
        ("r1", "a", None, 1, T0, "X", '{"Event":"X","n":3}'),
        ("r1", "a", None, 1, T0, "X", '{"Event":"X","n":1}'),
        ("r1", "a", None, 1, None, "X", '{"Event":"X","n":0}'),
        ("r1", "a", "1", 1, None, None, None),
        ("r1", "a", "1", 1, None, None, None),
    ]
    out = {(r.attempt_id, r.seq): r for r in capture.dedupe_events(events(spark, rows)).collect()}
    assert out[(None, 1)].payload == '{"Event":"X","n":1}'
    assert out[(None, 1)].copies == 4
    assert out[("1", 1)].copies == 2 and out[("1", 1)].payload is None


def test_bad_payload_reasons(spark):
    # Made-up corrupted payloads for the test.
    payloads = {
        1: None,
        2: "",
        3: '{"Event":"SparkListenerJobStart"',
        4: '{"Event":"SparkListenerJobStart"} trailing',
        5: "[1, 2]",
        6: '{"Event": 5}',
        7: '{"event":"SparkListenerJobStart"}',
        8: ' {"Event":"SparkListenerJobStart","Job ID":1} ',
        9: '{"Event":"SparkListenerJobStart"},{"x":1}',
        10: "{'Event':'SparkListenerJobStart'}",
    }
    rows = [("r", "a", None, k, T0, None, v) for k, v in payloads.items()]
    got = {r.seq: r.reason for r in capture.with_bad_reason(events(spark, rows)).collect()}
    assert got == {
        1: "empty", 2: "empty", 3: "malformed_json", 4: "malformed_json", 5: "missing_event",
        6: "missing_event", 7: "missing_event", 8: None, 9: "malformed_json", 10: "malformed_json",
    }


def test_filter_close_and_start_event(spark):
    rows = [
        ("r1", "app-1", None, 1, T0, "SparkListenerTaskEnd", '{"Event":"SparkListenerTaskEnd"}'),
        ("r1", "app-1", None, 2, T0, "com.example.Custom", '{"Event":"com.example.Custom"}'),
        ("r1", "app-1", None, 3, T0, None, None),
        ("r1", "app-1", None, 4, T0, "SparkListenerApplicationEnd", '{"Event":"SparkListenerApplicationEnd"}'),
        ("r1", "app-1", None, 5, T0, "SparkListenerJobStart", '{"Event":"SparkListenerJobStart"}'),
        ("r2", "app-2", "1", 1, T0, "SparkListenerJobStart", '{"Event":"SparkListenerJobStart"}'),
    ]
    df = events(spark, rows)
    kept = sorted((r.run_id, r.seq) for r in capture.filter_event_types(df).collect())
    assert kept == [("r1", 2), ("r1", 3), ("r1", 4), ("r1", 5), ("r2", 1)]
    closed = {(r.run_id, r.seq): r.is_complete for r in capture.close_at_application_end(df).collect()}
    assert closed == {("r1", 1): True, ("r1", 2): True, ("r1", 3): True, ("r1", 4): True, ("r2", 1): False}

    runs = spark.createDataFrame(
        [("r1", "app-1", None, "naïve 🚀 job ", "ann", T0, "4.1.2"), ("r9", "app-9", None, "x", "bob", T0, "4.1.2")],
        "run_id string, app_id string, attempt_id string, app_name string, spark_user string, start_ts timestamp, spark_version string",
    )
    with_start = capture.with_start_event(df, runs)
    start = with_start.where((F.col("run_id") == "r1") & (F.col("seq") == 0)).collect()
    assert len(start) == 1 and with_start.where(F.col("run_id") == "r9").count() == 0
    line = start[0].payload
    assert line.startswith('{"Event":"SparkListenerApplicationStart","App Name":"naïve 🚀 job ","App ID":"app-1"')
    assert json.loads(line) == {
        "Event": "SparkListenerApplicationStart", "App Name": "naïve 🚀 job ", "App ID": "app-1",
        "Timestamp": int(T0.timestamp() * 1000), "User": "ann",
    }
    parsed = typed.application_events(with_start).where(F.col("seq") == 0).collect()[0]
    assert parsed.app_name == "naïve 🚀 job " and parsed.spark_user == "ann" and parsed.reported_attempt_id is None
