WITH {{parsed_log}},
totals AS (
    SELECT sensor_id,
        count(*) AS records,
        count(*) FILTER (temperature_text = 'err') AS temperature_errs,
        count(*) FILTER (vibration_text = 'err') AS vibration_errs,
        (sum(temperature) * 100)::HUGEINT AS t,
        nullif(count(temperature) - temperature_errs, 0) AS tn,
        (sum(vibration) * 100)::HUGEINT AS v,
        nullif(count(vibration) - vibration_errs, 0) AS vn
    FROM parsed_log
    WHERE sensor_id <> ''
    GROUP BY sensor_id
)
SELECT sensor_id, records, temperature_errs, vibration_errs,
    (sign(t) * ((2 * abs(t) + tn) // (2 * tn))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_temperature,
    (sign(v) * ((2 * abs(v) + vn) // (2 * vn))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_vibration
FROM totals
