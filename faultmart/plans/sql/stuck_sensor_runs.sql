WITH {{measured}},
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY created_at_dt, temperature, vibration)
            - row_number()
                OVER (PARTITION BY sensor_id, temperature, vibration ORDER BY created_at_dt) AS run
    FROM (SELECT DISTINCT * FROM measured WHERE created_at_dt IS NOT NULL)
)
SELECT sensor_id, min(created_at_dt) AS started_at, max(created_at_dt) AS ended_at,
    count(*) AS readings, temperature, vibration
FROM placed
GROUP BY sensor_id, temperature, vibration, run
HAVING count(*) >= 5
