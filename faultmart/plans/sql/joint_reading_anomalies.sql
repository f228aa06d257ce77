WITH {{measured}},
fitted AS (
    SELECT sensor_id,
        avg(temperature) AS mean_t, stddev_pop(temperature) AS std_t,
        avg(vibration) AS mean_v, stddev_pop(vibration) AS std_v,
        corr(temperature, vibration) AS r
    FROM measured
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1 AND count(DISTINCT vibration) > 1
        AND abs(r) < 0.999
),
standardised AS (
    SELECT *, (temperature - mean_t) / std_t AS x, (vibration - mean_v) / std_v AS y
    FROM measured JOIN fitted USING (sensor_id)
)
SELECT sensor_id, created_at_dt, temperature, vibration,
    (x * x - 2 * r * x * y + y * y) / (1 - r * r) AS score
FROM standardised
WHERE score > 13.82
