"""The mirror's settings: intervals, policies, run directories, retention and violations, with made-up configurations."""

import json
from datetime import datetime, timezone

import pytest

from eventlake.operators import capture, policy, stored

CONF = "run_id string, conf_key string, conf_value string, set_order int"
P = policy.DEFAULT_PREFIX


def conf(spark, runs):
    rows = [(run, P + key if not key.startswith("=") else key[1:], value, i) for run, entries in runs.items() for i, (key, value) in enumerate(entries)]
    return spark.createDataFrame(rows, CONF)


def test_intervals(spark):
    texts = {
        "300s": 300_000, "5m": 300_000, "5h": 18_000_000, "1h-30m": 1_800_000, "1,5s": 1500, "1.s": 1000, "-0.5s": -500, "0.0019S": 1,
        "5": None, "5 milliseconds": None, "5 Seconds": None, "1d": None, "5min": None, "1.5m": None, "30m1h": None, "": None, " 5m": None, None: None,
    }
    table = conf(spark, {"r": [("rotation.interval", t) for t in texts], "s": [("Rotation.interval", "5m")]})
    found = policy.normalize_intervals(table.union(table)).collect()
    assert len(found) == len(texts)
    assert {r.conf_value: (r.interval_ms, r.is_valid) for r in found} == {t: (ms, ms is not None) for t, ms in texts.items()}


def test_policies(spark):
    table = conf(spark, {
        "defaults": [("dir", "s3://b/logs")],
        "off": [("Dir", "s3://b/logs"), ("rolling.maxFileSize", "3m")],
        "later wins": [("dir", "x"), ("dir", "y"), ("rolling.maxFileSize", "1m"), ("rolling.maxFileSize", "2M"), ("rotation.interval", "1h"), ("rotation.interval", "soon")],
        "unset again": [("dir", "x"), ("dir", None)],
        "own": [("dir", "d"), ("rolling.maxFileSize", "2097151"), ("rolling.minFileSize", "10 MB"), ("rolling.maxFilesToRetain", "many"), ("rolling.overwrite", "TRUE"), ("rotation.interval", "1m")],
    })
    mb = 1 << 20
    assert {r.run_id: tuple(r)[1:] for r in policy.resolve_log_policy(table).collect()} == {
        "defaults": (True, "s3://b/logs", 10 * mb, True, mb, None, "true", 300_000, True),
        "off": (False, None, 3 * mb, True, mb, None, "true", 300_000, False),
        "later wins": (True, "y", 2 * mb, True, mb, None, "true", 300_000, True),
        "unset again": (False, None, 10 * mb, True, mb, None, "true", 300_000, False),
        "own": (True, "d", 2 * mb - 1, False, None, "many", "TRUE", 60_000, False),
    }


def test_violations(spark):
    table = conf(spark, {
        "a": [("rolling.maxFileSize", "10 MB"), ("rotation.interval", "5"), ("rolling.maxFilesToRetain", "0"), ("Dir", "x"), ("ROLLING.overwrite", "true")],
        "b": [("rolling.maxFileSize", "1m"), ("rolling.maxFilesToRetain", "007"), ("rolling.overwrite", "yes"), ("other", "?")],
        "mended": [("rotation.interval", "5"), ("rotation.interval", "5m"), ("rolling.maxFileSize", None)],
    })
    assert {(r.run_id, r.conf_key.removeprefix(P), r.violation, r.effect) for r in policy.log_policy_violations(table).collect()} == {
        ("a", "rolling.maxFileSize", "unreadable_size", "refused"),
        ("a", "rotation.interval", "invalid_interval", "ignored"),
        ("a", "rolling.maxFilesToRetain", "invalid_retention", "ignored"),
        ("a", "Dir", "wrong_case", "ignored"),
        ("a", "ROLLING.overwrite", "wrong_case", "ignored"),
        ("b", "rolling.maxFileSize", "size_too_small", "refused"),
    }


def test_run_directories(spark):
    bases = {
        "r1": ("file:///tmp/./l", "file:/tmp/l/"), "r2": ("s3://b/x/../logs", "s3://b/logs/"), "r3": ("s3://b/logs/", "s3://b/logs/"),
        "r4": ("s3://b/my logs", None), "r5": (None, None),
    }
    runs = spark.createDataFrame([(r, f"app-{r}", None) for r in bases] * 2, "run_id string, app_id string, attempt_id string")
    pol = policy.resolve_log_policy(conf(spark, {r: [("dir", base)] for r, (base, _) in bases.items()}))
    for length, size in ((6, 6), (-1, 3), (99, 10)):
        found = policy.assign_run_directories(runs, pol, "seed", length).collect()
        assert {r.run_id: (r.run_dir, r.is_valid) for r in found} == {
            r: (want and f"{want}{next(f.new_run_id for f in found if f.run_id == r)}/", want is not None) for r, (_, want) in bases.items() if r != "r5"
        }
        assert all(len(r.new_run_id) == size and r.new_run_id.isascii() and r.new_run_id.isalnum() for r in found)
    again = {r.run_id: r.new_run_id for r in policy.assign_run_directories(runs, pol, "seed", 99).collect()}
    assert again == {r.run_id: r.new_run_id for r in found} and len(set(again.values())) == 4
    other = {r.run_id: r.new_run_id for r in policy.assign_run_directories(runs, pol, "another seed", 99).collect()}
    assert all(other[r] != again[r] for r in again)


def test_newest_segments_are_kept(spark):
    rows = [(f"s/r/eventlog_v2_{log}/events_{s}_{log}", s, f"{log}{s}") for log, segments in {"a": (1, 2, 10), "b": (3,)}.items() for s in segments for _ in range(2)]
    table = spark.createDataFrame(rows, "file_path string, segment int, payload string").selectExpr(
        "'r' AS run_id", "'a' AS app_id", "null AS attempt_id", "segment", "1L AS seq", "null AS arrival_ts", "'X' AS event_type", "payload", "true AS is_complete", "file_path"
    )
    kept = lambda n: sorted(r.payload for r in stored.retain_latest_segments(table, n).collect())
    assert kept(1) == ["a10", "a10", "b3", "b3"]
    assert kept(2) == ["a10", "a10", "a2", "a2", "b3", "b3"]
    assert len(kept(None)) == len(rows)
    with pytest.raises(ValueError):
        stored.retain_latest_segments(table, 0)


def test_start_events_are_encoded(spark):
    at = datetime(2026, 11, 2, 0, 0, 0, 123000, tzinfo=timezone.utc)
    schema = "run_id string, app_id string, attempt_id string, seq long, app_name string, reported_app_id string, event_time timestamp, spark_user string, reported_attempt_id string"
    name = 'a "b" \\ é 🚀\n'
    rows = [("r", "a", None, 1, name, "A", at, "u", "2"), ("r", "a", None, 2, None, None, None, "u", None)]
    found = {r.seq: r.payload for r in capture.encode_application_starts(spark.createDataFrame(rows, schema)).collect()}
    assert found[2] == '{"Event":"SparkListenerApplicationStart","User":"u"}'
    assert found[1].startswith('{"Event":"SparkListenerApplicationStart","App Name":"a ') and found[1].endswith(f'","App ID":"A","Timestamp":{int(at.timestamp() * 1000)},"User":"u","App Attempt ID":"2"}}')
    assert json.loads(found[1])["App Name"] == name
