WITH {{validated_log}}
SELECT created_at_dt, log_level, sensor_id, temperature, vibration, run_date::VARCHAR AS "partition"
FROM validated_log
WHERE reason IS NULL
