WITH work AS (
    SELECT DISTINCT equipment_id, lower(trim(part, ' ')) AS part, started_at
    FROM repairs
    WHERE equipment_id IS NOT NULL AND started_at IS NOT NULL AND trim(part, ' ') != ''
),
followed AS (
    SELECT *, lead(started_at) OVER (PARTITION BY equipment_id, part ORDER BY started_at) AS next_at
    FROM work
)
SELECT part, count(DISTINCT equipment_id) AS equipment, count(*) AS repairs,
    count(*) FILTER (next_at <= started_at + INTERVAL 30 DAY) AS repeated_soon,
    repeated_soon / count(*) AS repeat_share,
    avg(epoch(next_at - started_at)) / 86400 AS avg_days_to_next
FROM followed
GROUP BY part
