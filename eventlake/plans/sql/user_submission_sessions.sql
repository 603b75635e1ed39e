-- Each user's starts split into sessions by idle gaps of more than thirty minutes.
WITH r AS (SELECT DISTINCT ON (run_id) run_id, spark_user, start_ts FROM app_runs),
m AS (
  SELECT *, CASE WHEN lag(start_ts) OVER w IS NULL
                   OR epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM r WINDOW w AS (PARTITION BY spark_user ORDER BY start_ts)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY spark_user ORDER BY start_ts, run_id ROWS UNBOUNDED PRECEDING) AS s FROM m
)
SELECT spark_user, min(start_ts) AS session_start, max(start_ts) AS session_end, count(*) AS runs
FROM n GROUP BY spark_user, s
