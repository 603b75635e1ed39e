-- The value in force per run and key: the one applied last.
SELECT run_id, conf_key, conf_value, set_order, times_set
FROM (
  SELECT run_id, conf_key, conf_value, set_order,
         count(DISTINCT set_order) OVER (PARTITION BY run_id, conf_key)::INTEGER AS times_set,
         row_number() OVER (PARTITION BY run_id, conf_key ORDER BY set_order DESC) AS rn
  FROM conf_entries
) WHERE rn = 1
