-- One row per completed stage attempt, from the first completion by position.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
               ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
    FROM listener_events) WHERE rn = 1 AND payload IS NOT NULL AND length(payload) > 0
), g AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Event') = 'VARCHAR'
                 THEN json_extract_string(payload, '$.Event') END AS ev
  FROM d
), s AS (
  SELECT run_id, app_id, attempt_id, seq, json_extract(payload, '$."Stage Info"') AS si FROM g
  WHERE ev = 'SparkListenerStageCompleted'
), t AS (
  SELECT run_id, app_id, attempt_id, seq,
    CASE WHEN json_type(si, '$."Stage ID"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(si, '$."Stage ID"')::BIGINT AS INTEGER) END AS stage_id,
    CASE WHEN json_type(si, '$."Stage Attempt ID"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(si, '$."Stage Attempt ID"')::BIGINT AS INTEGER) END AS stage_attempt_id,
    CASE WHEN json_type(si, '$."Stage Name"') = 'VARCHAR' THEN json_extract_string(si, '$."Stage Name"') END AS stage_name,
    CASE WHEN json_type(si, '$."Number of Tasks"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(si, '$."Number of Tasks"')::BIGINT AS INTEGER) END AS num_tasks,
    CASE WHEN json_type(si, '$."Submission Time"') IN ('BIGINT', 'UBIGINT') THEN json_extract(si, '$."Submission Time"')::BIGINT END AS sub_ms,
    CASE WHEN json_type(si, '$."Completion Time"') IN ('BIGINT', 'UBIGINT') THEN json_extract(si, '$."Completion Time"')::BIGINT END AS done_ms,
    CASE WHEN json_type(si, '$."Failure Reason"') = 'VARCHAR' THEN json_extract_string(si, '$."Failure Reason"') END AS failure_reason,
    CASE WHEN json_type(si, '$.Accumulables') = 'ARRAY' THEN json_extract(si, '$.Accumulables') END AS accs
  FROM s
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, stage_id, stage_attempt_id ORDER BY seq) AS k
    FROM t WHERE stage_id IS NOT NULL AND stage_attempt_id IS NOT NULL) WHERE k = 1
), acc AS (
  SELECT run_id, app_id, attempt_id, stage_id, stage_attempt_id, i, json_extract(accs, '$[' || i || ']') AS a
  FROM (SELECT *, unnest(range(json_array_length(accs)::BIGINT)) AS i FROM f WHERE accs IS NOT NULL)
), runtime AS (
  SELECT run_id, app_id, attempt_id, stage_id, stage_attempt_id,
         arg_min(CASE WHEN json_type(a, '$.Value') = 'VARCHAR' THEN json_extract_string(a, '$.Value')
                      WHEN json_type(a, '$.Value') IN ('BIGINT', 'UBIGINT') THEN json_extract(a, '$.Value')::VARCHAR
                      ELSE 'x' END, i) AS v
  FROM acc WHERE json_type(a, '$.Name') = 'VARCHAR' AND json_extract_string(a, '$.Name') = 'internal.metrics.executorRunTime'
  GROUP BY ALL
)
SELECT f.run_id, f.app_id, f.attempt_id, f.stage_id, f.stage_attempt_id, stage_name, num_tasks,
       done_ms - sub_ms AS duration_ms, failure_reason IS NOT NULL AS failed,
       CASE WHEN regexp_full_match(r.v, '-?[0-9]+') THEN TRY_CAST(r.v AS BIGINT) END AS executor_run_time_ms
FROM f LEFT JOIN runtime r
  ON f.run_id = r.run_id AND f.app_id = r.app_id AND f.attempt_id IS NOT DISTINCT FROM r.attempt_id
 AND f.stage_id = r.stage_id AND f.stage_attempt_id = r.stage_attempt_id
