-- Per log and event type over the deduplicated events.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
               ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
    FROM listener_events) WHERE rn = 1
)
SELECT run_id, app_id, attempt_id, event_type, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(sum(octet_length(encode(payload))), 0)::BIGINT AS payload_bytes
FROM d GROUP BY run_id, app_id, attempt_id, event_type
