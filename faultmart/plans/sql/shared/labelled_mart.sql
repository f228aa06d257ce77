-- Mart rows from `matches`, kept apart by their label. Means are rounded in whole hundredths.
SELECT label, equipment_id, sensor_id, log_level, created_at_dt::DATE AS created_at_dt,
    equipment_name, group_name,
    count(sensor_id)::INTEGER AS count,
    (sign(sum(temperature)) * (
        (abs(sum(temperature) * 200)::HUGEINT + count(temperature))
        // (2 * nullif(count(temperature), 0))
    )::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_temperature,
    (sign(sum(vibration)) * (
        (abs(sum(vibration) * 200)::HUGEINT + count(vibration))
        // (2 * nullif(count(vibration), 0))
    )::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_vibration
FROM matches
GROUP BY 1, 2, 3, 4, 5, 6, 7
