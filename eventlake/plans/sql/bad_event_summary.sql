-- Per log: rows caught by each payload check and the share of bad rows.
WITH j AS (
  SELECT run_id, app_id, attempt_id,
         CASE WHEN payload IS NULL OR length(payload) = 0 THEN 'empty'
              WHEN NOT json_valid(payload) THEN 'malformed_json'
              WHEN json_type(payload) <> 'OBJECT' OR json_type(payload, '$.Event') IS DISTINCT FROM 'VARCHAR'
                THEN 'missing_event' END AS reason
  FROM listener_events
)
SELECT run_id, app_id, attempt_id, count(*) AS rows,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (WHERE reason = 'missing_event') AS missing_event,
       count(reason)::DOUBLE / count(*) AS bad_share
FROM j GROUP BY ALL
