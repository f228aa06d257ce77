WITH {{measured}},
fitted AS (
    SELECT sensor_id, count(*) AS readings,
        count(DISTINCT temperature) > 1 AS temperature_varies,
        count(DISTINCT vibration) > 1 AS vibration_varies,
        regr_slope(temperature, epoch(created_at_dt)) * 86400 AS temperature_slope,
        regr_slope(vibration, epoch(created_at_dt)) * 86400 AS vibration_slope,
        corr(temperature, vibration) AS r
    FROM measured
    WHERE created_at_dt IS NOT NULL
    GROUP BY sensor_id
    HAVING count(*) >= 10 AND count(DISTINCT created_at_dt::DATE) >= 2
)
SELECT sensor_id, readings,
    if(temperature_varies, temperature_slope, 0) AS temperature_per_day,
    if(vibration_varies, vibration_slope, 0) AS vibration_per_day,
    if(temperature_varies AND vibration_varies, r, NULL) AS correlation
FROM fitted
