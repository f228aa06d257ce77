-- Each timed error once per equipment that carries its sensor.
WITH {{equipment_records}}
SELECT equipment_id, sensor_id, created_at_dt
FROM equipment_records
WHERE log_level = 'ERROR' AND created_at_dt IS NOT NULL
