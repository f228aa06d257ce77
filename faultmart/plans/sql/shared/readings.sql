-- One row per usable stored reading.
SELECT sensor_id, created_at_dt, 'temperature' AS measure, temperature AS reading
FROM failure_history
WHERE temperature <> 0
UNION ALL
SELECT sensor_id, created_at_dt, 'vibration', vibration
FROM failure_history
WHERE vibration <> 0
