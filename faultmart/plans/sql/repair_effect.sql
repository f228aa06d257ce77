WITH {{equipment_records}}
SELECT repair_id, equipment_id, started_at, ended_at, part,
    count(*) FILTER (created_at_dt >= started_at - INTERVAL 30 DAY AND created_at_dt < started_at)
        AS failures_before,
    count(*) FILTER (created_at_dt >= started_at AND created_at_dt < ended_at) AS failures_during,
    count(*) FILTER (created_at_dt >= ended_at AND created_at_dt < ended_at + INTERVAL 30 DAY)
        AS failures_after,
    failures_after / nullif(failures_before, 0) AS after_ratio
FROM repairs
LEFT JOIN equipment_records USING (equipment_id)
WHERE equipment_id IS NOT NULL AND ended_at >= started_at
GROUP BY repair_id, equipment_id, started_at, ended_at, part
