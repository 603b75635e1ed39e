-- Power-of-two payload size buckets per event type over the deduplicated events.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, app_id, attempt_id, seq
               ORDER BY arrival_ts ASC NULLS LAST, payload ASC NULLS LAST, event_type ASC NULLS LAST) AS rn
    FROM listener_events) WHERE rn = 1 AND payload IS NOT NULL AND length(payload) > 0
), s AS (SELECT event_type, octet_length(encode(payload))::BIGINT AS size FROM d)
SELECT event_type, (length(bin(size)) - 1)::INTEGER AS bucket, count(*) AS events,
       min(size) AS min_bytes, max(size) AS max_bytes
FROM s GROUP BY ALL
