"""Values of typed tables and reports on single events made up for the test."""

import json

from eventlake.operators.executors import executor_removal_reasons
from eventlake.operators.typed import job_starts, stage_events

EVENTS = "run_id string, app_id string, attempt_id string, seq long, arrival_ts timestamp, event_type string, payload string"


def test_empty_places_among_stages_keep_their_position(spark):
    payload = {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [4, 5, 6], "Stage Infos": [None, {"Stage ID": 5}, None]}
    none = {"Event": "SparkListenerJobStart", "Job ID": 2, "Stage IDs": [], "Stage Infos": []}
    rows = [("r", "a", None, i, None, p["Event"], json.dumps(p)) for i, p in enumerate((payload, none))]
    found = job_starts(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted((r["job_id"], r["stage_pos"], r["stage_id"]) for r in found if r["stage_id"]) == [(1, 2, 5)]
    assert sorted((r["job_id"], r["stage_pos"]) for r in found) == [(1, 1), (1, 2), (1, 3), (2, 0)]


def test_removal_reasons_differ_by_later_lines(spark):
    key = "run_id string, app_id string, attempt_id string, executor_id string"
    reasons = [" Lost 12 \n host A", "lost 3 \n host b", "LOST 7 \n HOST A ", None]
    removed = spark.createDataFrame([("r", "a", None, str(i), "removed", t) for i, t in enumerate(reasons)], key + ", action string, removed_reason string")
    found = executor_removal_reasons(removed, spark.createDataFrame([("r", "a", None, "0", "h")], key + ", host string")).collect()
    assert {(r["reason_class"], r["removals"], r["hosts"]) for r in found} == {("lost # \n host a", 2, 1), ("lost # \n host b", 1, 0), ("(none)", 1, 0)}


def test_accumulated_values_keep_their_text(spark):
    values = ["100.0", "1.50", "1e5", "-2.5E-3", "7", '"1.50 \\" 2.0"', "123456789012345678901234567890", "null", '"x"']
    accumulables = ",".join(f'{{"ID":{i},"Name":"n: 1.0","Value":{v}}}' for i, v in enumerate(values))
    payload = f'{{"Event":"SparkListenerStageCompleted","Stage Info":{{"Stage ID":1,"Stage Name":"a 1.0","Accumulables":[{accumulables}]}}}}'
    plain = '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":2,"Accumulables":[{"ID":1,"Value":12}]}}'
    rows = [("r", "a", None, i, None, "SparkListenerStageCompleted", p) for i, p in enumerate((payload, plain))]
    found = {r["stage_id"]: r for r in stage_events(spark.createDataFrame(rows, EVENTS)).collect()}
    assert [a["value"] for a in found[1]["accumulables"]] == [
        "100.0", "1.50", "1e5", "-2.5E-3", "7", '1.50 " 2.0', "123456789012345678901234567890", None, "x",
    ]
    assert [a["id"] for a in found[1]["accumulables"]] == list(range(len(values)))
    assert found[1]["stage_name"] == "a 1.0"
    assert [a["value"] for a in found[2]["accumulables"]] == ["12"]
