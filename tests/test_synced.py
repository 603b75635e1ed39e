"""Typed tables that follow a changing store. All logs are made up for the test."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from eventlake.operators import synced, typed

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
START = '{"Event":"SparkListenerApplicationStart","App Name":"n","App ID":"x","Timestamp":1}'
END = '{"Event":"SparkListenerApplicationEnd","Timestamp":%d}'
OTHER = '{"Event":"com.example.Audit"}'
A, B, C, D = (f"s/r{i}/eventlog_v2_{name}/events_" for i, name in enumerate("abcd"))

# The store at each sync: for every file its lines and the hour of its last change.
STATES = [
    {f"{A}1_a": ([START, OTHER], 1), f"{A}2_a": ([OTHER], 1), f"{B}1_b": ([START], 1), f"{C}1_c": ([START, OTHER], 1)},
    # a grew, b was replaced by lines of the same length, c was deleted, d is new and in part unreadable
    {f"{A}1_a": ([START, OTHER], 1), f"{A}2_a": ([OTHER, END % 5], 2), f"{B}1_b": ([START.replace('"n"', '"m"')], 2), f"{D}1_d": ([OTHER], 2), f"{D}2_d.lz4": (["?"], 2)},
    # a lost its oldest file, and the others stay
    {f"{A}2_a": ([OTHER, END % 5], 2), f"{B}1_b": ([START.replace('"n"', '"m"')], 2), f"{D}1_d": ([OTHER], 2), f"{D}2_d.lz4": (["?"], 2)},
]


@pytest.fixture(autouse=True)
def few_tables(monkeypatch):
    """Four of the typed tables are enough to follow the store."""
    names = ["application_events", "block_updates", "other_events", "stage_events"]
    monkeypatch.setattr(typed, "TYPED_TABLES", {name: typed.TYPED_TABLES[name] for name in names})


def tables_of(spark, state, unlisted=()):
    lines = [(path, i + 1, line) for path, (text, _) in state.items() for i, line in enumerate(text)]
    listing = [(path, sum(len(t) + 1 for t in text), T0 + timedelta(hours=hour)) for path, (text, hour) in state.items() if path not in unlisted] * 2
    return (
        spark.createDataFrame(lines, "file_path string, line_no long, line string"),
        spark.createDataFrame(listing, "path string, size_bytes long, modified_ts timestamp"),
    )


def content(spark, base):
    return {name: sorted(map(str, synced.read_synced(spark, base, name).collect())) for name in ("application_events", "other_events", "stage_events")}


def files(base):
    return {p: p.stat().st_mtime_ns for p in Path(base).rglob("*") if p.is_file()}


def test_tables_follow_the_store(spark, tmp_path, monkeypatch):
    kept = str(tmp_path / "kept")
    synced.sync_event_tables(*tables_of(spark, STATES[0]), kept)
    first = content(spark, kept)

    def stop(events):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(typed.TYPED_TABLES, "block_updates", stop)
        with pytest.raises(RuntimeError):
            synced.sync_event_tables(*tables_of(spark, STATES[1]), kept)
    assert content(spark, kept) == first  # a sync that stopped shows nothing

    for state in STATES[1:]:
        synced.sync_event_tables(*tables_of(spark, state), kept)
    fresh = str(tmp_path / "fresh")
    synced.sync_event_tables(*tables_of(spark, STATES[2]), fresh)
    assert content(spark, kept) == content(spark, fresh) != first
    rows = {(r.log_dir[-1], r.run_id, r.table_name, r.rows) for r in synced.synced_rows(spark, kept).collect()}
    assert rows == {("a", "r0", "other_events", 1), ("a", "r0", "application_events", 1), ("b", "r1", "application_events", 1), ("d", "r3", "other_events", 1)}
    assert [r.seq for r in synced.read_synced(spark, kept, "application_events").where("run_id = 'r0'").collect()] == [2]
    assert {r.log_dir[-1]: r.sync for r in synced.current_logs(spark, kept).collect()} == {"a": 3, "b": 2, "d": 2}  # only a was loaded again
    assert [r.path for r in spark.read.parquet(f"{kept}/_unreadable/v00000003").collect()] == [f"{D}2_d.lz4"]

    before = files(kept)
    synced.sync_event_tables(*tables_of(spark, STATES[2]), kept)
    assert files(kept) == before  # nothing changed, nothing written

    synced.sync_event_tables(*tables_of(spark, {}), kept)
    assert synced.synced_rows(spark, kept).isEmpty()


def test_files_that_are_not_listed_are_always_loaded(spark, tmp_path):
    for name in ("n", "m"):
        state = {f"{B}1_b": ([START.replace('"n"', f'"{name}"')], 1)}
        synced.sync_event_tables(*tables_of(spark, state, state), str(tmp_path / "t"))
        assert [r.app_name for r in synced.read_synced(spark, str(tmp_path / "t"), "application_events").collect()] == [name]
