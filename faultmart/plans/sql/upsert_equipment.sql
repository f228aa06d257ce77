WITH snapshots AS (SELECT * FROM equipment), {{chosen}},
kept AS (
    SELECT * FROM chosen QUALIFY run_date = max(run_date) OVER (PARTITION BY equipment_id)
    UNION ALL
    SELECT * FROM equipment WHERE equipment_id IS NULL
)
SELECT equipment_id, name, group_name, updated_at_dt, run_date::VARCHAR AS "partition" FROM kept
