"""Cores and memory that applications held, and the plans of their queries. All rows are made up for the test."""

import json
from datetime import datetime, timedelta, timezone

from eventlake.operators import capacity
from eventlake.operators.executions import SQL_END, SQL_START, plan_text, sql_plan_history
from eventlake.plans import reports

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
LOG = "run_id string, app_id string, attempt_id string"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_cores_by_the_hour(spark):
    lifetimes = [
        ("r", "a", None, 4, at(30), at(90)),
        ("r", "a", None, 2, at(60), None),  # held until its log ends, at 200
        ("r", "a", None, None, at(370), at(380)),  # no known cores
        ("s", "a", "1", 8, at(90), at(95)),  # comes when the first one goes
        ("s", "a", "1", 9, at(50), at(50)),  # never held
        ("t", "a", None, 5, at(10), None),  # its log has no end
    ]
    ends = [("r", "a", None, at(200)), ("s", "a", "1", at(0))]
    held = capacity.held_executors(
        spark.createDataFrame(lifetimes, f"{LOG}, total_cores int, added_time timestamp, removed_time timestamp"),
        spark.createDataFrame(ends, f"{LOG}, log_end timestamp"),
    )
    found = capacity.cluster_cores_timeline(held)
    rows = {
        (int((r.hour.astimezone(timezone.utc) - T0).total_seconds() / 3600), r.logs, round(r.mean_cores * 60), r.peak_cores, int((r.peak_time.astimezone(timezone.utc) - T0).total_seconds() / 60))
        for r in found.collect()
    }
    assert rows == {(0, 1, 120, 4, 30), (1, 2, 4 * 30 + 2 * 60 + 8 * 5, 10, 90), (2, 1, 120, 2, 120), (3, 1, 40, 2, 180), (6, 1, 0, 0, 360)}
    assert capacity.cluster_cores_timeline(held.limit(0)).count() == 0


def test_core_hours_add_up(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    by_hour = sum(r.mean_cores for r in reports.cluster_cores_timeline(spark, folder).collect())
    by_log = sum(r.core_hours for r in reports.executor_core_hours(spark, folder).collect())
    assert by_hour > 0 and abs(by_hour - by_log) < 1e-6 * by_log


def test_memory_asked_for_and_used(spark):
    metrics = [
        ("r1", "JVMHeapMemory", "1", 900 << 20), ("r1", "JVMHeapMemory", "driver", 9 << 40), ("r1", "JVMOffHeapMemory", "1", 9 << 40),
        ("r2", "JVMHeapMemory", "1", 100 << 20), ("r2", "JVMHeapMemory", None, 9 << 40), ("r4", "JVMHeapMemory", "1", 5), ("r5", "JVMHeapMemory", "1", None), ("gone", "JVMHeapMemory", "1", 7),
        ("r6", "JVMHeapMemory", "1", 1 << 29),
    ]
    runs = [("r1", "etl", at(0)), ("r2", "etl", at(5)), ("r3", "etl", at(5)), ("r4", "etl ", at(0)), ("r5", "idle", at(0)), ("r6", None, at(0))]
    conf = [("r3", "spark.executor.memory", "2g", 1), ("r3", "spark.executor.memory", "600", 2), ("r1", "spark.executor.memory", "8g", 1), ("r4", "spark.executor.memory", "1 GB", 1), ("r6", "spark.executor.memory", None, 1)]
    found = capacity.executor_memory_headroom(
        spark.createDataFrame(metrics, "run_id string, metric string, executor_id string, value long"),
        spark.createDataFrame(runs, "run_id string, app_name string, start_ts timestamp"),
        spark.createDataFrame(conf, "run_id string, conf_key string, conf_value string, set_order int"),
    )
    assert {tuple(r) for r in found.collect()} == {("etl", 2, 900 << 20, 600 << 20, 1.5), ("etl ", 1, 5, None, None), (None, 1, 1 << 29, 1 << 30, 0.5)}


def node(name, *children):
    return {"nodeName": name, "children": list(children), "metrics": [{"id": 1}]}


def test_plan_text():
    assert plan_text(node("Sort", node("Join", node("Scan a"), node("Scan b")), node("X"))) == "Sort(Join(Scan a,Scan b),X)"
    deep = node("P")
    for _ in range(5000):
        deep = node("P", deep)
    assert plan_text(deep) == "P(" * 5000 + "P" + ")" * 5000
    assert [plan_text(t) for t in (None, [], {}, {"nodeName": "A"})] == [None, None, None, "A"]


def test_plan_history(spark):
    scan, sort = node("Scan"), node("Sort", node("Scan"))
    runs = [  # run, plan, description, duration in ms (None: still open), error
        ("r1", scan, "daily", 10, ""), ("r1", scan, "daily", 20, ""), ("r2", scan, "daily", 999, "failed"),
        ("r2", sort, "daily", 45, ""), ("r2", sort, "hourly", None, ""), ("r2", None, "daily", 1, ""), ("r2", sort, "", 1, ""), ("r2", sort, None, 1, ""), ("gone", sort, "daily", 1, ""),
    ]
    rows = []
    for i, (run, plan, description, ms, error) in enumerate(runs):
        body = {"executionId": i, "time": 1000 * i, "description": description, "sparkPlanInfo": plan}
        rows.append((run, "a", None, 2 * i, SQL_START, json.dumps(body)))
        if ms is not None:
            rows.append((run, "a", None, 2 * i + 1, SQL_END, json.dumps({"executionId": i, "time": 1000 * i + ms, "errorMessage": error})))
    # The first execution starts again with another plan, which doesn't count.
    rows.append(("r1", "a", None, 99, SQL_START, json.dumps({"executionId": 0, "time": 9, "description": "again", "sparkPlanInfo": sort})))
    others = spark.createDataFrame(rows, f"{LOG}, seq long, event_class string, body string")
    named = spark.createDataFrame([("r1", "etl"), ("r2", "etl")], "run_id string, app_name string")
    history = sql_plan_history(others, named)
    assert history._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2  # events and runs are each read once
    found = {(r.description, r.plan): (r.executions, r.runs, r.first_start.timestamp(), r.last_start.timestamp(), r.median_ms, r.slowdown) for r in history.collect()}
    assert found == {
        ("daily", "Scan"): (3, 2, 0, 2, 15.0, 1.0), ("daily", "Sort(Scan)"): (1, 1, 3, 3, 45.0, 3.0), ("hourly", "Sort(Scan)"): (1, 1, 4, 4, None, None),
    }
