-- Rows up to each log's first application end, with completeness.
WITH e AS (
  SELECT run_id, app_id, attempt_id, min(seq) AS end_seq FROM listener_events
  WHERE event_type = 'SparkListenerApplicationEnd' GROUP BY ALL
)
SELECT l.*, e.end_seq IS NOT NULL AS is_complete
FROM listener_events l LEFT JOIN e
  ON l.run_id IS NOT DISTINCT FROM e.run_id AND l.app_id IS NOT DISTINCT FROM e.app_id
 AND l.attempt_id IS NOT DISTINCT FROM e.attempt_id
WHERE e.end_seq IS NULL OR l.seq <= e.end_seq
