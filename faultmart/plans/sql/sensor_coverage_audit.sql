WITH {{pairs}},
sensors AS (SELECT sensor_id FROM failure_history UNION SELECT sensor_id FROM pairs),
counted AS (
    SELECT sensor_id,
        (SELECT count(*) FROM failure_history h WHERE h.sensor_id = s.sensor_id) AS failures,
        (SELECT count(equipment_id) FROM pairs p WHERE p.sensor_id = s.sensor_id)
            AS equipment_count,
        (SELECT count(DISTINCT equipment_id) FROM pairs p JOIN dim_equipment USING (equipment_id)
         WHERE p.sensor_id = s.sensor_id AND "current") AS known_equipment
    FROM sensors s
    WHERE sensor_id IS NOT NULL
)
SELECT *,
    CASE
        WHEN equipment_count = 0 THEN 'unmapped'
        WHEN equipment_count > 1 THEN 'shared'
        WHEN known_equipment = 0 THEN 'unknown_equipment'
        WHEN failures = 0 THEN 'silent'
        ELSE 'ok'
    END AS status
FROM counted
