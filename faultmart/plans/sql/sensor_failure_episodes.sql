WITH flagged AS (
    SELECT *,
        created_at_dt > lag(created_at_dt) OVER (PARTITION BY sensor_id ORDER BY created_at_dt)
            + INTERVAL 600 SECOND AS after_pause
    FROM failure_history
    WHERE log_level = 'ERROR' AND created_at_dt IS NOT NULL AND sensor_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sensor_id ORDER BY created_at_dt)
        AS episode
    FROM flagged
)
SELECT sensor_id, min(created_at_dt) AS started_at, max(created_at_dt) AS ended_at,
    count(*) AS errors,
    max(nullif(temperature, 0)) AS peak_temperature,
    max(abs(nullif(vibration, 0))) AS peak_vibration
FROM numbered
GROUP BY sensor_id, episode
