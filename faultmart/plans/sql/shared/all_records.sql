-- Stored and delivered records together.
WITH {{parsed_log}}
SELECT created_at_dt, log_level, sensor_id, temperature, vibration FROM failure_history
UNION ALL
SELECT created_at_dt, log_level, sensor_id, temperature, vibration FROM parsed_log
