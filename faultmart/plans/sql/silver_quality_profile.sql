SELECT "partition",
    count(*) AS records,
    count(*) FILTER (created_at_dt IS NULL) AS null_times,
    count(*) FILTER (created_at_dt > etl_inserted) AS future_times,
    count(*) FILTER (log_level IS NULL OR log_level NOT IN ('ERROR', 'WARNING')) AS odd_levels,
    count(*) FILTER (coalesce(sensor_id, '') = '') AS missing_sensors,
    count(DISTINCT nullif(sensor_id, '')) AS sensors,
    count(*) FILTER (temperature IS NULL OR vibration IS NULL) AS null_readings,
    count(*) FILTER (temperature = 0 OR vibration = 0) AS zero_readings,
    records - count(DISTINCT row(created_at_dt, log_level, sensor_id, temperature, vibration))
        AS repeats
FROM failure_history
GROUP BY "partition"
