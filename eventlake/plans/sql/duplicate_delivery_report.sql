-- Re-delivery per log: rows, positions, repeats, exact copies and conflicting positions.
WITH per_seq AS (
  SELECT run_id, app_id, attempt_id, seq, count(*) AS n,
         count(DISTINCT (arrival_ts, event_type, payload)) AS dr,
         count(DISTINCT (event_type, payload)) AS db
  FROM (SELECT run_id, app_id, attempt_id, seq,
               coalesce(arrival_ts::VARCHAR, '~null') AS arrival_ts,
               coalesce('v' || event_type, 'n') AS event_type, coalesce('v' || payload, 'n') AS payload
        FROM listener_events)
  GROUP BY ALL
)
SELECT run_id, app_id, attempt_id, sum(n)::BIGINT AS rows, count(*) AS distinct_seq,
       count(*) FILTER (WHERE n > 1) AS repeated_seq, (sum(n) - sum(dr))::BIGINT AS exact_copies,
       count(*) FILTER (WHERE db > 1) AS conflicting_seq
FROM per_seq GROUP BY ALL HAVING count(*) FILTER (WHERE n > 1) > 0
