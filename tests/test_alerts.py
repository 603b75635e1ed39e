"""Alerts for overdue stages, over several batches with a stop after each. All events are made up for the test."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from eventlake.operators import stages, typed
from eventlake.schemas import LISTENER_EVENTS
from eventlake.streaming import alerts

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
MINUTE = 60_000


def event(seq, minute, stage=None, submitted=None, completed=None, name="s", attempt=0, run="r"):
    start = round(T0.timestamp() * 1000)
    at = {k: start + m * MINUTE for k, m in (("Submission Time", submitted), ("Completion Time", completed)) if m is not None}
    kind = "SparkListenerX" if stage is None else "SparkListenerStageCompleted" if completed is not None else "SparkListenerStageSubmitted"
    payload = json.dumps({"Event": kind, "Stage Info": {"Stage ID": stage, "Stage Attempt ID": attempt, "Stage Name": name} | at})
    return {"run_id": run, "app_id": "a", "attempt_id": None, "seq": seq, "arrival_ts": minute if minute is None else T0 + timedelta(minutes=minute), "event_type": kind, "payload": payload}


FILES = [
    [event(1, 0, 1, submitted=0), event(2, 1, 2, submitted=1), event(3, 5, 3, submitted=0, name="long"), event(1, 0, 7, submitted=0, run="quiet")],
    [event(4, 70), event(9, None, 4, submitted=0, completed=61, name="ended")],  # stages 1, 2 and 3 are overdue
    [event(5, 80, 2, submitted=1, completed=40), event(6, 130, 3, submitted=0, completed=120, name="later name")],  # stage 2 ended in time
    [event(1, -1), event(3, 999, 3, submitted=0, completed=1)],  # seq 1 was no stage after all; a late copy of seq 3 doesn't count
]
EXPECTED = {(3, "long", 120), (4, "ended", 61)}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_alerts_follow_the_input(spark, tmp_path, order):
    seen = []
    for i in order:
        rows = [[e[f.name] for f in LISTENER_EVENTS.fields] for e in FILES[i]]
        spark.createDataFrame(rows, LISTENER_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        events = spark.readStream.schema(LISTENER_EVENTS).parquet(str(tmp_path / "in"))
        alerts.start_overdue_stream(events, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
        seen.append({(r.stage_id, r.stage_name, r.elapsed_ms // MINUTE) for r in alerts.current_alerts(spark, str(tmp_path / "out")).collect()})
    assert seen[-1] == EXPECTED
    if order[0] == 0:
        assert seen[:3] == [set(), {(1, "s", 70), (2, "s", 69), (3, "long", 70), (4, "ended", 61)}, {(1, "s", 130), *EXPECTED}]
