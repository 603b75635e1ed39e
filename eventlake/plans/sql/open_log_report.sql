-- Logs without an application end, with idle time against the table's latest arrival.
WITH per_log AS (
  SELECT run_id, app_id, attempt_id,
         bool_or(event_type IS NOT DISTINCT FROM 'SparkListenerApplicationEnd') AS has_end,
         count(DISTINCT seq) AS rows_seen, max(seq) AS last_seq, max(arrival_ts) AS last_arrival_ts
  FROM listener_events GROUP BY ALL
), ref AS (SELECT max(arrival_ts) AS r FROM listener_events)
SELECT run_id, app_id, attempt_id, rows_seen, last_seq, last_arrival_ts,
       (epoch_us(r) - epoch_us(last_arrival_ts)) / 3600000000.0 AS idle_hours,
       coalesce((epoch_us(r) - epoch_us(last_arrival_ts)) / 3600000000.0 > 24, false) AS stale
FROM per_log, ref WHERE NOT has_end
