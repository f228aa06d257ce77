WITH {{equipment_days}},
totals AS (
    SELECT *,
        sum(failures) OVER (by_day ROWS 6 PRECEDING) AS week,
        sum(failures) OVER (by_day ROWS 27 PRECEDING) AS four_weeks,
        count(*) FILTER (failures = 0) OVER by_day AS quiet_days
    FROM equipment_days
    WINDOW by_day AS (PARTITION BY equipment_id ORDER BY day)
)
SELECT equipment_id, day, failures, week::BIGINT AS failures_7d, four_weeks::BIGINT AS failures_28d,
    count(*) FILTER (failures > 0) OVER (PARTITION BY equipment_id, quiet_days ORDER BY day)
        AS streak_days
FROM totals
