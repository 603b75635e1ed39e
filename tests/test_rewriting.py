"""Stored logs with secrets masked, and closed copies of abandoned logs. All secrets and logs are made up."""

import json
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.functions.redaction import mask
from eventlake.operators.typed import REDACTED, SECRET_PATTERN

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
ENV = '{"Event":"SparkListenerEnvironmentUpdate", "Spark Properties" : {"a.password":"x\\"y", "b" : "my tok\\u0065n","c":"plain", "Secret":5 },"JVM Information":{}}'
MASKED = ENV.replace('"x\\"y"', f'"{REDACTED}"').replace('"my tok\\u0065n"', f'"{REDACTED}"').replace('"Secret":5', f'"Secret":"{REDACTED}"')
START = '{"Event":"SparkListenerApplicationStart","App ID":"A"}'
JOB = '{"Event":"SparkListenerJobStart","Properties":{"spark.access.key":"k"},"password":"not a setting"}'
FILES = {
    "s/r1/eventlog_v2_a/events_1_a": [START, ENV, '{"half": "a li'],
    "s/r1/eventlog_v2_a/events_3_a.zstd": [JOB, "[1]", '{"no event": "password"}'],
    "s/r2/eventlog_v2_b/events_2_b": ["broken"],
    "s/r2/eventlog_v2_b/events_4_b": [START.replace("A\"", "B\""), '{"Event":"X"}'],
    "s/r3/eventlog_v2_c/events_1_c": ['{"Event":"X"}'],
}


def write_tables(spark, folder):
    lines = [(path, i + 1, line) for path, text in FILES.items() for i, line in enumerate(text)]
    old = T0 - timedelta(hours=25)
    listing = [(p, 1, T0 if "_c" in p else old) for p in [*FILES, "s/r1/eventlog_v2_a/appstatus_a", "s/r2/eventlog_v2_b/appstatus_b.inprogress"]]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{folder}/log_file_lines.parquet")
    spark.createDataFrame(listing, "path string, size_bytes long, modified_ts timestamp").write.parquet(f"{folder}/storage_listing.parquet")


def written(folder):
    return {str(p.relative_to(folder)): p.read_text().splitlines() for p in Path(folder).rglob("*") if p.is_file() and not p.name.startswith(".")}


texts = st.sampled_from(["password", "b", "", 'to"ken', "token", "é\n", REDACTED])
values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | texts, lambda v: st.lists(v) | st.dictionaries(texts, v), max_leaves=5)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from(["P", "Q", "password"]), st.dictionaries(texts, values) | values), st.sampled_from([None, 1]), st.booleans())
def test_masking_equals_masking_parsed_values(event, indent, ascii_only):
    secret = re.compile(SECRET_PATTERN)
    text = f" {json.dumps(event, indent=indent, ensure_ascii=ascii_only)}"
    expected, count = json.loads(text), 0
    for section in ({"P", "Q"} & set(event)):
        for name, value in event[section].items() if isinstance(event[section], dict) else ():
            if value != REDACTED and (secret.search(name) or isinstance(value, str) and secret.search(value)):
                expected[section][name], count = REDACTED, count + 1
    out, found = mask(text, {"P", "Q"}, secret, REDACTED)
    assert (json.loads(out), found) == (expected, count)
    assert mask(out, {"P", "Q"}, secret, REDACTED) == (out, 0)
    assert count or out == text


def test_paths_are_taken_apart_for_files_and_not_for_lines(spark, tmp_path):
    from eventlake.operators import stored
    from eventlake.sources.tables import Tables

    write_tables(spark, tmp_path)
    t = Tables(spark, str(tmp_path))
    rows = stored.load_stored_logs(t.log_file_lines, t.storage_listing)
    assert "events_([0-9]+)" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == sum(map(len, FILES.values()))
