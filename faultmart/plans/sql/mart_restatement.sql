WITH {{stored_mart}}, {{loaded_dimension}},
records AS (SELECT * FROM failure_history),
dimension AS (SELECT * FROM loaded_dimension),
{{mart}},
both_marts AS (
    SELECT equipment_id, equipment_name, group_name, count AS old_count, 0 AS new_count
    FROM stored_mart
    UNION ALL
    SELECT equipment_id, equipment_name, group_name, 0, count FROM mart
)
SELECT equipment_id, equipment_name, group_name,
    sum(old_count)::BIGINT AS failures_before, sum(new_count)::BIGINT AS failures_after
FROM both_marts
GROUP BY ALL
HAVING failures_before <> failures_after
