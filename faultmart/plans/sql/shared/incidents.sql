-- Each equipment's errors in series without a pause of more than 30 minutes.
WITH {{equipment_errors}},
flagged AS (
    SELECT *, created_at_dt > lag(created_at_dt) OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM equipment_errors
    WINDOW by_time AS (PARTITION BY equipment_id ORDER BY created_at_dt)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER by_time AS incident
    FROM flagged
    WINDOW by_time AS (PARTITION BY equipment_id ORDER BY created_at_dt)
)
SELECT equipment_id, min(created_at_dt) AS started_at, max(created_at_dt) AS ended_at,
    count(*) AS errors, first(sensor_id ORDER BY created_at_dt, sensor_id) AS first_sensor
FROM numbered
GROUP BY equipment_id, incident
