"""Reports on tasks, executors and runs, on small logs made up for the test."""

import json
import random
from datetime import datetime, timedelta, timezone
from statistics import median

from eventlake.functions.medians import RunningMedian
from eventlake.operators import diagnosis, stages, tasks
from eventlake.plans import reports

EVENTS = "run_id string, app_id string, attempt_id string, seq long, arrival_ts timestamp, event_type string, payload string"
LOG = "run_id string, app_id string, attempt_id string"
T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def task(seq, stage, task_id, ms, reason="Success", executor="1", attempt=0):
    payload = {
        "Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": attempt, "Task End Reason": {"Reason": reason},
        "Task Info": {"Task ID": task_id, "Executor ID": executor, "Host": f"h{executor}"}, "Task Metrics": {"Executor Run Time": ms},
    }
    return "r", "a", None, seq, None, None, json.dumps(payload)


ROWS = [
    task(1, 1, 10, 5), task(2, 1, 11, 9, executor="2"), task(3, 1, 12, 9), task(4, 1, 13, 5), task(5, 1, 13, 100),  # task 13 ends twice
    task(6, 1, 14, 999, "TaskKilled"), task(7, 2, 20, 0), task(8, 3, 30, 4), task(9, 3, 31, "4"), task(10, "3", 32, 4), task(11, 3, 33, 10), task(12, 3, 34, 6, executor=None),
]


def test_task_skew(spark):
    names = spark.createDataFrame([("r", "a", None, 1, 0, "map"), ("r", "a", "1", 2, 0, "other log")], f"{LOG}, stage_id int, stage_attempt_id int, stage_name string")
    found = tasks.stage_task_skew(tasks.task_ends(spark.createDataFrame(ROWS, EVENTS)), names).collect()
    assert {r.stage_id: tuple(r)[5:] for r in found} == {
        1: ("map", 4, 28, 7.0, 9, 11, "2", "h2", 9 / 7),
        2: (None, 1, 0, 0.0, 0, 20, "1", "h1", None),
        3: (None, 3, 20, 6.0, 10, 33, "1", "h1", 10 / 6),
    }


def test_executor_utilization(spark):
    lives = [("r", "a", None, "1", "h1", 2, at(0), at(10)), ("r", "a", None, "2", "h2", 4, at(0), None), ("r", "a", None, "3", "h3", None, at(0), None), ("r", "a", None, "4", "h4", 1, None, at(5))]
    lifetimes = spark.createDataFrame(lives, f"{LOG}, executor_id string, host string, total_cores int, added_time timestamp, removed_time timestamp")
    ends = spark.createDataFrame([("r", "a", None, at(1))], f"{LOG}, log_end timestamp")
    found = tasks.executor_utilization(lifetimes, ends, tasks.task_ends(spark.createDataFrame(ROWS, EVENTS))).collect()
    busy = 5 + 9 + 5 + 999 + 0 + 4 + 0 + 10
    assert {r.executor_id: tuple(r)[6:] for r in found} == {"1": (20_000, 8, busy, busy / 20_000), "2": (4000, 1, 9, 9 / 4000), "3": (0, 0, 0, None)}


def test_running_medians():
    rng = random.Random(1)
    for _ in range(50):
        values, running = [], RunningMedian()
        assert running.value() is None
        for _ in range(rng.randint(1, 40)):
            values.append(rng.randint(0, 20))
            running.add(values[-1])
            assert running.value() == median(values)


SUMMARY = f"{LOG}, app_name string, start_ts timestamp, exit_code int, duration_ms long, is_complete boolean"


def test_runs_are_compared_with_earlier_ones(spark):
    runs = [
        ("b", "l", None, "x", at(5), 0, 100, True), ("a", "l", None, "x", at(5), None, 300, True), ("c", "l", "1", "x", at(9), 0, 50, True), ("d", "l", None, "x", at(99), 0, 0, True),
        ("e", "l", None, "x", at(1), 1, 7, True), ("f", "l", None, "x", at(1), None, None, False), ("g", "l", None, "x ", at(7), 0, 9, True),
    ]
    usage = spark.createDataFrame([("a", "l", None, 10), ("c", "l", None, 99), ("b", "l", None, 30)], f"{LOG}, input_bytes long")
    found = diagnosis.run_regressions(spark.createDataFrame(runs, SUMMARY), usage).collect()
    assert {r.run_id: (r.earlier_runs, r.usual_duration_ms, r.duration_ratio, r.input_bytes, r.usual_input_bytes, r.input_ratio) for r in found} == {
        "a": (0, None, None, 10, None, None), "b": (1, 300.0, 1 / 3, 30, 10.0, 3.0), "c": (2, 200.0, 0.25, 0, 20.0, 0.0),
        "d": (3, 100.0, 0.0, 0, 10.0, 0.0), "g": (0, None, None, 0, None, None),
    }
    assert {r.start_ts.replace(tzinfo=timezone.utc) for r in found if r.run_id == "d"} == {at(99)}


def test_stage_metrics_of_each_log(spark):
    read, spill = "internal.metrics.input.bytesRead", "internal.metrics.diskBytesSpilled"
    done = lambda run, attempt_id, seq, stage_id, *values, action="completed": (run, "l", attempt_id, seq, action, stage_id, 0, [(i, *v) for i, v in enumerate(values)])
    rows = [
        done("a", None, 1, 1, (read, "5"), (read, "6"), ("other", "7")), done("a", None, 2, 2, (read, "x"), (spill, "1"), (None, "9")), done("a", None, 3, 1, (read, "100")),  # stage 1 ends twice
        done("a", "1", 1, 1), (None, "l", None, 1, "completed", 1, 0, None), done("b", None, 1, 1, ("other", "7"), (read, None)),
        done("c", None, 1, None, (read, "1")), done("c", None, 2, 1, (read, "1"), action="submitted"),  # no stage of this log ended
    ]
    ended = spark.createDataFrame(rows, f"{LOG}, seq long, action string, stage_id int, stage_attempt_id int, accumulables array<struct<id long, name string, value string>>")
    found = stages.shuffle_spill_per_app(ended)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1  # stages are read once
    assert {(r.run_id, r.attempt_id): tuple(r)[3:] for r in found.collect()} == {
        ("a", None): (0, 0, 0, 1, 11, True), ("a", "1"): (0, 0, 0, 0, 0, False), (None, None): (0, 0, 0, 0, 0, False), ("b", None): (0, 0, 0, 0, 0, False),
    }


def test_runs_are_compared_on_one_deduplication(spark, tmp_path):
    def event(seq, kind, **more):
        return "r", "a", None, seq, at(seq), kind, json.dumps({"Event": kind, **more})

    stage = {"Stage ID": 1, "Stage Attempt ID": 0, "Accumulables": [{"ID": 1, "Name": "internal.metrics.input.bytesRead", "Value": 7}]}
    events = [event(1, "SparkListenerStageCompleted", **{"Stage Info": stage}), event(2, "SparkListenerApplicationEnd", Timestamp=int(at(9).timestamp() * 1000))]
    spark.createDataFrame(events + events, EVENTS).write.parquet(str(tmp_path / "listener_events.parquet"))
    spark.createDataFrame([("r", "a", None, "x", "u", at(0), "4")], f"{LOG}, app_name string, spark_user string, start_ts timestamp, spark_version string").write.parquet(str(tmp_path / "app_runs.parquet"))
    found = reports.run_regressions(spark, str(tmp_path))
    assert [(r.run_id, r.duration_ms, r.input_bytes) for r in found.collect()] == [("r", 9000, 7)]
    ran = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("FileScan parquet") == 2  # the runs and the events


def test_failed_runs_are_explained(spark):
    runs = [("bad", "l", None, "x", at(0), 3, 1, True), ("gone", "l", "1", "x", at(0), None, None, False), ("live", "l", None, "x", at(0), None, None, False), ("good", "l", None, "x", at(0), 0, 1, True)]
    open_logs = spark.createDataFrame([("gone", "l", "1", True), ("live", "l", None, False), ("good", "l", "2", True)], f"{LOG}, stale boolean")
    stage = lambda run, attempt_id, seq, stage_id, attempt, reason, a=0, b=9, action="completed": (run, "l", attempt_id, seq, action, stage_id, attempt, reason, a if a is None else at(a), at(b))
    stages = spark.createDataFrame(
        [
            stage("bad", None, 1, 1, 0, "lost"), stage("bad", None, 2, 1, 1, None),  # recovered
            stage("bad", None, 5, 2, 1, "cause", 10, 20), stage("bad", None, 6, 2, 0, None), stage("bad", None, 4, 3, 0, "earlier"), stage("bad", None, 9, None, 0, "no stage"),
            stage("gone", "1", 1, 1, 0, "why", None), stage("gone", None, 9, 2, 0, "another log"), stage("gone", "1", 9, 5, 0, "open", action="submitted"),
        ],
        f"{LOG}, seq long, action string, stage_id int, stage_attempt_id int, failure_reason string, submission_time timestamp, completion_time timestamp",
    )
    losses = [("1", 10), ("1", 12), ("2", 20), ("3", 21), (None, 15)]
    executors = spark.createDataFrame([("bad", "l", None, "removed", e, at(t)) for e, t in losses] + [("bad", "l", None, "added", "7", at(15))], f"{LOG}, action string, executor_id string, event_time timestamp")
    found = diagnosis.failed_run_diagnosis(spark.createDataFrame(runs, SUMMARY), open_logs, stages, executors).collect()
    assert {tuple(r) for r in found} == {("bad", "x", "error_exit", 3, 2, 2, 1, "cause", 2), ("gone", "x", "vanished", None, 1, 1, 0, "why", 0)}


def test_failures_are_foreseen_from_a_logs_opening(spark, tmp_path):
    def event(run, seq, minutes, kind, **more):
        return run, "a", None, seq, at(60 * minutes), kind, json.dumps({"Event": kind, **more})

    rows = []
    for i in range(60):
        # Made-up logs: those that fail lose executors early. Every fourth is still open.
        bad = i % 3 == 0
        rows += [event(f"r{i}", s, s / 10, "SparkListenerExecutorRemoved" if bad else "SparkListenerBlockUpdated", Timestamp=1) for s in range(1, 6 + i % 2)]
        if i % 4:
            rows.append(event(f"r{i}", 90, 30, "SparkListenerApplicationEnd", ExitCode=int(bad)))
    later = [event(f"r{i}", 50 + s, 20, "SparkListenerExecutorRemoved", Timestamp=1) for i in range(60) for s in range(8)]
    scores = []
    for name, events in (("early", rows), ("more", rows + later)):
        spark.createDataFrame(events, EVENTS).write.parquet(str(tmp_path / name / "listener_events.parquet"))
        scored = reports.app_failure_model(spark, str(tmp_path / name))
        # Fitting passes over its input many times, so that mustn't be the captured events.
        assert not [f for f in scored.inputFiles() if "listener_events" in f]
        scores.append({r.run_id: r for r in scored.collect()})
    first, second = scores
    assert len(first) == 60 and all(abs(first[r].failure_probability - second[r].failure_probability) < 1e-9 for r in first)
    assert {r for r in first if first[r].role == "open"} == {f"r{i}" for i in range(0, 60, 4)}
    assert all((r.failure_probability > 0.5) == (int(r.run_id[1:]) % 3 == 0) for r in first.values())
    weights = {p.pattern: p.weight for p in first["r0"].patterns}
    assert weights["share_executorremoved"] > 0 > weights["share_blockupdated"]
