-- Each equipment's failures on every day from its first failure to its last.
WITH {{equipment_records}},
counted AS (
    SELECT equipment_id, created_at_dt::DATE AS day, count(*) AS failures
    FROM equipment_records
    WHERE created_at_dt IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT equipment_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counted
    GROUP BY equipment_id
)
SELECT equipment_id, day, coalesce(failures, 0) AS failures
FROM calendar LEFT JOIN counted USING (equipment_id, day)
