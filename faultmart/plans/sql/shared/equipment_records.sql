-- Each stored record once per equipment that carries its sensor.
WITH {{pairs}}
SELECT p.equipment_id, h.*
FROM failure_history h
JOIN pairs p ON p.sensor_id = h.sensor_id
WHERE p.equipment_id IS NOT NULL
