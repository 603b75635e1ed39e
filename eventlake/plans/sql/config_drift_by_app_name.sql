-- Settings whose effective value differs between runs of the same application name.
WITH r AS (SELECT DISTINCT ON (run_id) run_id, app_name FROM app_runs),
names AS (SELECT app_name, count(*) AS runs FROM r GROUP BY app_name HAVING count(*) >= 2),
eff AS (SELECT run_id, conf_key, v FROM (SELECT run_id, conf_key, conf_value AS v, row_number() OVER (PARTITION BY run_id, conf_key ORDER BY set_order DESC) AS rn FROM conf_entries) WHERE rn = 1),
k AS (SELECT DISTINCT r.app_name, e.conf_key FROM eff e JOIN r USING (run_id) JOIN names USING (app_name)),
vals AS (
  SELECT k.app_name, k.conf_key, r.run_id, e.v
  FROM k JOIN r ON r.app_name = k.app_name
  LEFT JOIN eff e ON e.run_id = r.run_id AND e.conf_key = k.conf_key
)
SELECT app_name, conf_key, count(*) AS runs,
       (count(DISTINCT v) + CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE v IS NULL) AS runs_absent
FROM vals GROUP BY app_name, conf_key
HAVING count(DISTINCT v) + CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN 1 ELSE 0 END > 1
