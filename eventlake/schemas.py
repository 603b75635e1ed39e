"""Declared schemas of the input tables and of the event kinds read from payloads.

Every reader applies one of these instead of inferring, so a stream and a batch
read of the same data agree and a malformed file cannot change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_KEY = ["run_id", "app_id", "attempt_id"]

LISTENER_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("attempt_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

APP_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("attempt_id", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("spark_user", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("spark_version", T.StringType()),
    ]
)

CONF_ENTRIES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("conf_key", T.StringType()),
        T.StructField("conf_value", T.StringType()),
        T.StructField("set_order", T.IntegerType()),
    ]
)

LOG_FILE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STORAGE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "listener_events": LISTENER_EVENTS,
    "app_runs": APP_RUNS,
    "conf_entries": CONF_ENTRIES,
    "log_file_lines": LOG_FILE_LINES,
    "storage_listing": STORAGE_LISTING,
}

# Wire schemas of the listener event kinds, as DDL for from_json. String fields
# are read as VARIANT so that a number or an object in a string field can be
# told apart from a real string (from_json would silently turn 5 into "5").
BLOCK_MANAGER_ID = "struct<`Executor ID`: variant, `Host`: variant, `Port`: int>"
STORAGE_LEVEL = (
    "struct<`Use Disk`: boolean, `Use Memory`: boolean, `Use Off Heap`: boolean, "
    "`Deserialized`: boolean, `Replication`: int>"
)
ACCUMULABLE = "struct<`ID`: bigint, `Name`: variant, `Value`: variant>"
STAGE_INFO = (
    "struct<`Stage ID`: int, `Stage Attempt ID`: int, `Stage Name`: variant, "
    "`Number of Tasks`: int, `Parent IDs`: array<int>, `Submission Time`: bigint, "
    f"`Completion Time`: bigint, `Failure Reason`: variant, `Accumulables`: array<{ACCUMULABLE}>>"
)

APPLICATION_START = (
    "`App Name` variant, `App ID` variant, `Timestamp` bigint, `User` variant, `App Attempt ID` variant"
)
APPLICATION_END = "`Timestamp` bigint, `ExitCode` int"
JOB_START = (
    f"`Job ID` int, `Submission Time` bigint, `Stage Infos` array<{STAGE_INFO}>, "
    "`Stage IDs` array<int>, `Properties` map<string, variant>"
)
STAGE_SUBMITTED = f"`Stage Info` {STAGE_INFO}, `Properties` map<string, variant>"
STAGE_COMPLETED = f"`Stage Info` {STAGE_INFO}"
STAGE_EXECUTOR_METRICS = (
    "`Executor ID` variant, `Stage ID` int, `Stage Attempt ID` int, `Executor Metrics` map<string, variant>"
)
ENVIRONMENT_SECTIONS = [
    "JVM Information",
    "Spark Properties",
    "Hadoop Properties",
    "System Properties",
    "Metrics Properties",
    "Classpath Entries",
]
ENVIRONMENT_UPDATE = ", ".join(f"`{s}` map<string, variant>" for s in ENVIRONMENT_SECTIONS)
EXECUTOR_ADDED = (
    "`Timestamp` bigint, `Executor ID` variant, "
    "`Executor Info` struct<`Host`: variant, `Total Cores`: int, `Resource Profile Id`: int>"
)
EXECUTOR_REMOVED = "`Timestamp` bigint, `Executor ID` variant, `Removed Reason` variant"
BLOCK_MANAGER_ADDED = (
    f"`Block Manager ID` {BLOCK_MANAGER_ID}, `Maximum Memory` bigint, `Timestamp` bigint, "
    "`Maximum Onheap Memory` bigint, `Maximum Offheap Memory` bigint"
)
BLOCK_MANAGER_REMOVED = f"`Block Manager ID` {BLOCK_MANAGER_ID}, `Timestamp` bigint"
BLOCK_UPDATED = (
    f"`Block Updated Info` struct<`Block Manager ID`: {BLOCK_MANAGER_ID}, `Block ID`: variant, "
    f"`Storage Level`: {STORAGE_LEVEL}, `Memory Size`: bigint, `Disk Size`: bigint>"
)
UNPERSIST_RDD = "`RDD ID` int"
EXECUTOR_EXCLUSION = "`time` bigint, `executorId` variant, `taskFailures` int"
NODE_EXCLUSION = "`time` bigint, `hostId` variant, `executorFailures` int"
STAGE_EXCLUSION = (
    "`time` bigint, `executorId` variant, `hostId` variant, `taskFailures` int, "
    "`executorFailures` int, `stageId` int, `stageAttemptId` int"
)
UNSCHEDULABLE_TASK_SET = "`stageId` int, `stageAttemptId` int"
RESOURCE_PROFILE_ADDED = (
    "`Resource Profile Id` int, "
    "`Executor Resource Requests` map<string, struct<`Resource Name`: variant, `Amount`: double, "
    "`Discovery Script`: variant, `Vendor`: variant>>, "
    "`Task Resource Requests` map<string, struct<`Resource Name`: variant, `Amount`: double>>"
)
