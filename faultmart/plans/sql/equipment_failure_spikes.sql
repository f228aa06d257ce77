WITH {{equipment_days}},
baselines AS (
    SELECT *,
        count(*) OVER before AS days,
        sum(failures) OVER before AS total,
        28 * sum(failures * failures) OVER before - total * total AS scaled_variance
    FROM equipment_days
    WINDOW before AS (
        PARTITION BY equipment_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT equipment_id, day, failures, total / 28 AS baseline_mean,
    sqrt(scaled_variance) / 28 AS baseline_std
FROM baselines
WHERE days = 28 AND failures >= 10 AND 28 * failures - total > 3 * sqrt(scaled_variance)
