-- Deduplicated events that arrived after a later position of their log.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
               ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
    FROM listener_events) WHERE rn = 1 AND arrival_ts IS NOT NULL
), m AS (
  SELECT *, min(arrival_ts) OVER (PARTITION BY run_id, app_id, attempt_id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_min
  FROM d
)
SELECT run_id, app_id, attempt_id, seq, arrival_ts,
       floor((epoch_us(arrival_ts) - epoch_us(next_min)) / 1000)::BIGINT AS delay_ms
FROM m WHERE next_min < arrival_ts
