WITH {{stored_mart}},
totals AS (
    SELECT group_name, sum(count)::BIGINT AS failures, count(DISTINCT sensor_id) AS sensors,
        failures / nullif(sensors, 0) AS failures_per_sensor
    FROM stored_mart
    GROUP BY group_name
)
SELECT *, if(sensors > 0, rank() OVER (ORDER BY failures_per_sensor NULLS LAST), NULL) AS position
FROM totals
