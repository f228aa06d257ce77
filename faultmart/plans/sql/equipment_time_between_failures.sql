WITH {{equipment_errors}},
pauses AS (
    SELECT equipment_id,
        epoch_us(created_at_dt) - lag(epoch_us(created_at_dt))
            OVER (PARTITION BY equipment_id ORDER BY created_at_dt)
            AS micros,
        CASE WHEN micros > 1800e6 THEN micros / 3600e6 END AS hours
    FROM equipment_errors
)
SELECT equipment_id, count(hours) + 1 AS incidents,
    avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS longest_hours
FROM pauses
GROUP BY equipment_id
