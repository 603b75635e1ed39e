-- Missing positions per log, position 0 counted as present.
WITH s AS (
  SELECT DISTINCT run_id, app_id, attempt_id, seq FROM listener_events
  UNION
  SELECT DISTINCT run_id, app_id, attempt_id, 0 FROM listener_events
), p AS (
  SELECT *, lag(seq) OVER (PARTITION BY run_id, app_id, attempt_id ORDER BY seq) AS prev FROM s
)
SELECT run_id, app_id, attempt_id, prev AS after_seq, seq AS before_seq, seq - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND seq > prev + 1
