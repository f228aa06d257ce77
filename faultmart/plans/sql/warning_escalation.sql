WITH signals AS (
    SELECT DISTINCT sensor_id, log_level, created_at_dt
    FROM failure_history
    WHERE sensor_id <> '' AND created_at_dt IS NOT NULL
),
leads AS (
    SELECT w.sensor_id,
        (epoch_us(min(e.created_at_dt)) - epoch_us(w.created_at_dt)) / 1e6 AS seconds
    FROM signals w
    LEFT JOIN (SELECT * FROM signals WHERE log_level = 'ERROR') e
        ON e.sensor_id = w.sensor_id
        AND e.created_at_dt > w.created_at_dt
            AND e.created_at_dt <= w.created_at_dt + INTERVAL 48 HOUR
    WHERE w.log_level = 'WARNING'
    GROUP BY w.sensor_id, w.created_at_dt
)
SELECT sensor_id, count(*) AS warnings, count(seconds) AS escalated,
    escalated / warnings AS escalation_rate, avg(seconds) AS avg_lead_seconds
FROM leads
GROUP BY sensor_id
