WITH {{pairs}}, {{readings}},
sorted AS (
    SELECT equipment_id, measure, count(*) AS n, list(reading ORDER BY reading) AS ascending
    FROM readings JOIN pairs USING (sensor_id)
    WHERE equipment_id IS NOT NULL
    GROUP BY equipment_id, measure
)
SELECT equipment_id, measure, n AS readings,
    ascending[(n * 5 + 99) // 100] AS p05,
    ascending[(n * 50 + 99) // 100] AS p50,
    ascending[(n * 95 + 99) // 100] AS p95,
    ascending[(n * 99 + 99) // 100] AS p99
FROM sorted
