SELECT *, count(*) OVER same_record AS copies
FROM failure_history
WINDOW same_record AS (PARTITION BY created_at_dt, log_level, sensor_id, temperature, vibration)
QUALIFY 1 = row_number() OVER (same_record ORDER BY etl_inserted, "partition")
