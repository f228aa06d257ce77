WITH {{parsed_log}}
SELECT DISTINCT value, created_at_dt, sensor_id FROM parsed_log
