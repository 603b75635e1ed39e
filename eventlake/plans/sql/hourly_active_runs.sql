-- Runs active per UTC hour over the table's arrival span, empty hours included.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
               ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
    FROM listener_events) WHERE rn = 1 AND arrival_ts IS NOT NULL
), spans AS (
  SELECT run_id, date_trunc('hour', min(arrival_ts AT TIME ZONE 'UTC')) AS lo,
         date_trunc('hour', max(arrival_ts AT TIME ZONE 'UTC')) AS hi FROM d GROUP BY run_id
), grid AS (
  SELECT unnest(generate_series((SELECT min(lo) FROM spans), (SELECT max(hi) FROM spans), INTERVAL 1 HOUR)) AS hour
)
SELECT g.hour AT TIME ZONE 'UTC' AS hour, count(s.run_id) AS active_runs
FROM grid g LEFT JOIN spans s ON g.hour BETWEEN s.lo AND s.hi
GROUP BY g.hour
