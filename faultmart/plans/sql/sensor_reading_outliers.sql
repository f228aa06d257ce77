WITH {{readings}},
medians AS (
    SELECT sensor_id, measure, list(reading ORDER BY reading)[(count(*) + 1) // 2] AS sensor_median
    FROM readings
    WHERE sensor_id <> ''
    GROUP BY sensor_id, measure
    HAVING count(*) >= 20
),
distances AS (
    SELECT *, abs(reading::DECIMAL(22, 2) - sensor_median) AS distance
    FROM readings JOIN medians USING (sensor_id, measure)
),
spreads AS (
    SELECT sensor_id, measure, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread
    FROM distances
    GROUP BY sensor_id, measure
)
SELECT sensor_id, created_at_dt, measure, reading, sensor_median,
    spread::DECIMAL(18, 2) AS median_deviation
FROM distances JOIN spreads USING (sensor_id, measure)
WHERE spread > 0 AND distance > 6 * spread
