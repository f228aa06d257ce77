WITH {{stored_mart}},
monthly AS (SELECT *, date_trunc('month', created_at_dt)::DATE AS month FROM stored_mart)
SELECT group_name, month, log_level,
    grouping(group_name) = 1 AS all_groups,
    grouping(month) = 1 AS all_months,
    grouping(log_level) = 1 AS all_levels,
    sum(count)::BIGINT AS failures,
    count(DISTINCT sensor_id) AS sensors
FROM monthly
GROUP BY CUBE (group_name, month, log_level)
HAVING count(*) > 0
