WITH {{all_records}}
SELECT if(created_at_dt < '2020-01-01', 'archive', 'silver') AS store, sensor_id, log_level,
    created_at_dt::DATE AS day, count(*) AS records,
    count(temperature) AS temperature_readings, count(vibration) AS vibration_readings,
    sum(temperature) AS temperature_sum, sum(vibration) AS vibration_sum
FROM all_records
GROUP BY ALL
