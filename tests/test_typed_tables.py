"""Typed tables of single events against values written by hand. All events are made up."""

import json
from datetime import datetime, timezone

import pytest

from eventlake.operators.typed import TYPED_TABLES

EVENTS = "run_id string, app_id string, attempt_id string, seq long, arrival_ts timestamp, event_type string, payload string"
MS = 1793401200123
AT = datetime.fromtimestamp(MS // 1000, timezone.utc).replace(microsecond=123000, tzinfo=None)
S = "org.apache.spark.scheduler."
MANAGER = {"Executor ID": "driver", "Host": "h1", "Port": 7079}

# Events of each table, and the rows expected of them after the log key: seq (from 1) and the table's own columns.
CASES = {
    "stage_executor_metrics": (
        [
            {"Event": "SparkListenerStageExecutorMetrics", "Executor ID": "1", "Stage ID": 4, "Stage Attempt ID": 0, "Executor Metrics": {"JVMHeapMemory": 12, "x": "text"}},
            {"Event": "SparkListenerStageExecutorMetrics", "Executor ID": 7, "Stage ID": "4", "Executor Metrics": {"y": 1}},
            {"Event": "SparkListenerStageExecutorMetrics", "Executor ID": "1", "Executor Metrics": {}},
            {"Event": "SparkListenerStageExecutorMetrics", "Executor ID": "1"},
        ],
        [(1, "JVMHeapMemory", "1", 4, 0, 12), (1, "x", "1", 4, 0, None), (2, "y", None, None, None, 1)],
    ),
    "environment_properties": (
        [{"Event": "SparkListenerEnvironmentUpdate", "JVM Information": {"Java Home": "/j"}, "Spark Properties": {"spark.Access.Key": "k", "a": "my TOKEN", "b": ""}, "Other": {"c": "d"}}],
        [
            (1, "JVM Information", "Java Home", "/j", False),
            (1, "Spark Properties", "spark.Access.Key", "*********(redacted)", True),
            (1, "Spark Properties", "a", "*********(redacted)", True),
            (1, "Spark Properties", "b", "", False),
        ],
    ),
    "executor_events": (
        [
            {"Event": "SparkListenerExecutorAdded", "Timestamp": MS, "Executor ID": "1", "Executor Info": {"Host": "h", "Total Cores": 4, "Resource Profile Id": 0}},
            {"Event": "SparkListenerExecutorRemoved", "Timestamp": MS, "Executor ID": "1", "Removed Reason": " lost\n"},
            {"Event": "SparkListenerExecutorAdded", "Timestamp": "soon", "Executor ID": 1, "Executor Info": None},
        ],
        [(1, "added", AT, "1", "h", 4, 0, None), (2, "removed", AT, "1", None, None, None, " lost\n"), (3, "added", None, None, None, None, None, None)],
    ),
    "block_manager_events": (
        [
            {"Event": "SparkListenerBlockManagerAdded", "Block Manager ID": MANAGER, "Maximum Memory": 3, "Timestamp": MS, "Maximum Onheap Memory": 2, "Maximum Offheap Memory": 1},
            {"Event": "SparkListenerBlockManagerRemoved", "Block Manager ID": MANAGER, "Timestamp": MS, "Maximum Memory": 3},
        ],
        [(1, "added", AT, "driver", "h1", 7079, 3, 2, 1), (2, "removed", AT, "driver", "h1", 7079, None, None, None)],
    ),
    "block_updates": (
        [
            {
                "Event": "SparkListenerBlockUpdated",
                "Block Updated Info": {
                    "Block Manager ID": MANAGER, "Block ID": "rdd_1_2", "Memory Size": 5, "Disk Size": 6,
                    "Storage Level": {"Use Disk": True, "Use Memory": False, "Use Off Heap": False, "Deserialized": True, "Replication": 2},
                },
            },
            {"Event": "SparkListenerBlockUpdated"},
        ],
        [(1, "driver", "h1", 7079, "rdd_1_2", True, False, False, True, 2, 5, 6), (2, *[None] * 11)],
    ),
    "rdd_unpersists": ([{"Event": "SparkListenerUnpersistRDD", "RDD ID": 3}, {"Event": "SparkListenerUnpersistRDD", "rdd id": 3}], [(1, 3), (2, None)]),
    "executor_exclusions": (
        [
            {"Event": S + "SparkListenerExecutorExcluded", "time": MS, "executorId": "1", "taskFailures": 2},
            {"Event": S + "SparkListenerExecutorBlacklisted", "time": MS, "executorId": "1", "taskFailures": 2},
            {"Event": S + "SparkListenerExecutorUnexcluded", "time": MS, "executorId": "1", "taskFailures": 2},
            {"Event": S + "SparkListenerExecutorUnblacklisted", "time": MS, "executorId": "1"},
            {"Event": "SparkListenerExecutorExcluded", "time": MS, "executorId": "1"},
        ],
        [(1, "excluded", AT, "1", 2, False), (2, "excluded", AT, "1", 2, True), (3, "readmitted", AT, "1", None, False), (4, "readmitted", AT, "1", None, True)],
    ),
    "node_exclusions": (
        [
            {"Event": S + "SparkListenerNodeExcluded", "time": MS, "hostId": "h", "executorFailures": 2},
            {"Event": S + "SparkListenerNodeUnblacklisted", "time": MS, "hostId": "h", "executorFailures": 2},
        ],
        [(1, "excluded", AT, "h", 2, False), (2, "readmitted", AT, "h", None, True)],
    ),
    "stage_exclusions": (
        [
            {"Event": S + "SparkListenerExecutorExcludedForStage", "time": MS, "executorId": "1", "taskFailures": 2, "stageId": 3, "stageAttemptId": 0},
            {"Event": S + "SparkListenerNodeBlacklistedForStage", "time": MS, "hostId": "h", "executorFailures": 4, "stageId": 3, "stageAttemptId": 1},
        ],
        [(1, "executor", AT, "1", 2, 3, 0, False), (2, "node", AT, "h", 4, 3, 1, True)],
    ),
    "unschedulable_task_sets": (
        [{"Event": S + f"SparkListenerUnschedulableTaskSet{a}", "stageId": 3, "stageAttemptId": 1} for a in ("Added", "Removed")],
        [(1, "added", 3, 1), (2, "removed", 3, 1)],
    ),
    "resource_profiles": (
        [
            {
                "Event": "SparkListenerResourceProfileAdded", "Resource Profile Id": 1,
                "Executor Resource Requests": {"gpu": {"Amount": 2, "Discovery Script": "", "Vendor": "v"}},
                "Task Resource Requests": {"gpu": {"Amount": 0.5, "Vendor": "v"}},
            }
        ],
        [(1, "executor", "gpu", 1, 2.0, "", "v"), (1, "task", "gpu", 1, 0.5, None, None)],
    ),
    "other_events": (
        [{"Event": "com.example.Custom", "time": MS}, {"Event": "com.example.Custom", "timestamp": "2026"}, {"Event": S + "SparkListenerX"}, {"Event": "SparkListenerX"}],
        [
            (1, "com.example.Custom", f'{{"Event": "com.example.Custom", "time": {MS}}}', AT),
            (2, "com.example.Custom", '{"Event": "com.example.Custom", "timestamp": "2026"}', None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_rows_of_events(spark, name):
    events, expected = CASES[name]
    # The kind column misleads on purpose: only the payload counts. Cut-off text and other kinds give no row.
    payloads = [json.dumps(e) for e in events] + [json.dumps(events[0])[:-1], None, '{"Event":"SparkListenerLogStart"}']
    rows = [("r", "a", None, i, None, "SparkListenerJobEnd", p) for i, p in enumerate(payloads, 1)]
    found = [tuple(r) for r in TYPED_TABLES[name](spark.createDataFrame(rows, EVENTS)).collect()]
    assert {r[:3] for r in found} == {("r", "a", None)}
    assert sorted((r[3:] for r in found), key=str) == sorted(expected, key=str)


def test_escaped_names_are_found(spark):
    rows = [("r", "a", None, 1, None, None, '{"Event":"Spark\\u004cistenerUnpersistRDD","RDD ID":4}')]
    found = TYPED_TABLES["rdd_unpersists"](spark.createDataFrame(rows, EVENTS)).collect()
    assert [r.rdd_id for r in found] == [4]
