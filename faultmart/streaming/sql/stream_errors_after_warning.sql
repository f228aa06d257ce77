WITH signals AS (
    SELECT DISTINCT sensor_id, log_level, created_at_dt FROM failure_history WHERE sensor_id <> ''
)
SELECT e.sensor_id, e.created_at_dt AS error_at,
    count(*) AS warnings, max(w.created_at_dt) AS last_warning_at
FROM signals e
JOIN signals w
    ON w.sensor_id = e.sensor_id
    AND w.created_at_dt < e.created_at_dt AND w.created_at_dt >= e.created_at_dt - INTERVAL 48 HOUR
WHERE e.log_level = 'ERROR' AND w.log_level = 'WARNING'
GROUP BY e.sensor_id, e.created_at_dt
