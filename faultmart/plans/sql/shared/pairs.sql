-- The distinct pairs of the newest sensor list.
SELECT DISTINCT equipment_id, sensor_id
FROM equipment_sensors
WHERE run_date = (SELECT max(run_date) FROM equipment_sensors)
