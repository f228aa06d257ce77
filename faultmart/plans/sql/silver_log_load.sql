WITH {{parsed_log}}
SELECT created_at_dt, log_level, sensor_id, temperature, vibration, run_date::VARCHAR AS "partition"
FROM parsed_log
