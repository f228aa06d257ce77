WITH {{parsed_log}}, {{pairs}},
windowed AS (
    SELECT equipment_id, sensor_id,
        time_bucket(INTERVAL 15 MINUTE, created_at_dt) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM parsed_log JOIN pairs USING (sensor_id)
    WHERE log_level = 'ERROR' AND created_at_dt IS NOT NULL AND equipment_id IS NOT NULL
)
SELECT equipment_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS errors, count(DISTINCT sensor_id) AS sensors
FROM windowed
GROUP BY equipment_id, window_start
HAVING count(*) >= 20
