WITH {{incidents}},
by_month AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', started_at), ended_at, INTERVAL 1 MONTH))::DATE
            AS month
    FROM incidents
),
months AS (
    SELECT equipment_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM by_month
    GROUP BY equipment_id
)
SELECT equipment_id, month, count(started_at) AS incidents,
    coalesce(
        sum(epoch(least(ended_at, month + INTERVAL 1 MONTH) - greatest(started_at, month)))
            FILTER (started_at IS NOT NULL),
        0
    ) / 3600 AS incident_hours,
    1 - incident_hours / (24 * day(last_day(month))) AS availability
FROM months
LEFT JOIN by_month USING (equipment_id, month)
GROUP BY equipment_id, month
