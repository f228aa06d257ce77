SELECT equipment_id, sensor_id, max(run_date)::VARCHAR AS "partition"
FROM equipment_sensors
GROUP BY equipment_id, sensor_id,
    CASE WHEN equipment_id IS NULL OR sensor_id IS NULL THEN run_date END
