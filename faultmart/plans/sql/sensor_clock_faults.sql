WITH timed AS (
    SELECT *, created_at_dt > etl_inserted AS is_ahead,
        created_at_dt::DATE - etl_inserted::DATE AS days_ahead
    FROM failure_history
    WHERE sensor_id <> '' AND created_at_dt IS NOT NULL
)
SELECT sensor_id, count(*) AS records,
    count(*) FILTER (is_ahead) AS ahead,
    count(*) FILTER (days_ahead < -730) AS behind,
    (max(days_ahead) FILTER (is_ahead))::INTEGER AS max_days_ahead,
    max("partition") FILTER (is_ahead OR days_ahead < -730) AS last_faulty_run
FROM timed
GROUP BY sensor_id
HAVING ahead + behind > 0
