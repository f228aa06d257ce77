-- Sensors of one equipment with errors in three or more common five-minute slots.
WITH {{equipment_errors}},
slots AS (
    SELECT DISTINCT equipment_id, sensor_id, time_bucket(INTERVAL 5 MINUTE, created_at_dt) AS slot
    FROM equipment_errors
),
sized AS (SELECT *, count(*) OVER (PARTITION BY equipment_id, sensor_id) AS own FROM slots)
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
    count(DISTINCT a.slot) AS shared_slots, a.own AS slots_a, b.own AS slots_b
FROM sized a
JOIN sized b ON a.equipment_id = b.equipment_id AND a.slot = b.slot AND a.sensor_id < b.sensor_id
GROUP BY ALL
HAVING shared_slots >= 3
