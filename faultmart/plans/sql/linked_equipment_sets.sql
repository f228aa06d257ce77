WITH RECURSIVE listed AS (
    SELECT DISTINCT equipment_id, sensor_id
    FROM equipment_sensors
    WHERE equipment_id IS NOT NULL AND sensor_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.equipment_id, b.equipment_id AS other
    FROM listed a JOIN listed b USING (sensor_id)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.equipment_id, l.other FROM reach r JOIN links l ON l.equipment_id = r.other
),
members AS (
    SELECT equipment_id, min(other) AS set_id, count(*) AS set_size FROM reach GROUP BY equipment_id
),
totals AS (
    SELECT set_id, count(DISTINCT s.sensor_id) AS set_sensors, count(h.sensor_id) AS set_failures
    FROM (SELECT DISTINCT set_id, sensor_id FROM members JOIN listed USING (equipment_id)) s
    LEFT JOIN failure_history h ON h.sensor_id = s.sensor_id
    GROUP BY set_id
)
SELECT equipment_id, set_id, set_size, set_sensors, set_failures
FROM members JOIN totals USING (set_id)
