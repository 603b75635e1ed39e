-- One row per log and position: the first copy by arrival (nulls last), payload, event type.
SELECT run_id, app_id, attempt_id, seq, arrival_ts, event_type, payload, copies
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY run_id, app_id, attempt_id, seq) AS copies,
         row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
                            ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
  FROM listener_events
) WHERE rn = 1
