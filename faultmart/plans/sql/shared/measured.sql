-- The stored records that name a sensor and have both readings.
SELECT sensor_id, created_at_dt, temperature, vibration
FROM failure_history
WHERE sensor_id <> '' AND temperature <> 0 AND vibration <> 0
