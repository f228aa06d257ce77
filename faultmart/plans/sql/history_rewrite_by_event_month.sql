SELECT coalesce(strftime(created_at_dt, '%Y-%m'), 'unknown') AS event_month,
    count(*) AS records,
    count(DISTINCT "partition") AS source_partitions,
    min(created_at_dt) AS first_at,
    max(created_at_dt) AS last_at,
    sum(temperature)::DECIMAL(28, 2) AS temperature_sum,
    sum(vibration)::DECIMAL(28, 2) AS vibration_sum
FROM failure_history
GROUP BY event_month
