WITH snapshots AS (SELECT * FROM equipment), {{fresh}},
steps AS (
    SELECT *, lag(equipment_sk) OVER (PARTITION BY equipment_id ORDER BY run_date) AS previous_sk
    FROM fresh
),
closed AS (
    SELECT s.run_date, d.equipment_sk, d.equipment_id, d.name, d.group_name, s.updated_at_dt,
        d.valid_from
    FROM steps s JOIN dim_equipment d ON d.equipment_id = s.equipment_id
    WHERE s.previous_sk IS NULL AND d."current"
    UNION ALL
    SELECT s.run_date, p.equipment_sk, p.equipment_id, p.name, p.group_name, s.updated_at_dt,
        p.updated_at_dt
    FROM steps s JOIN fresh p ON p.equipment_sk = s.previous_sk
)
SELECT run_date, 'closed' AS change_type, equipment_sk, equipment_id, name, group_name,
    updated_at_dt,
    false AS "current", valid_from, updated_at_dt AS valid_to
FROM closed
UNION ALL
SELECT run_date,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM closed c WHERE c.run_date = f.run_date AND c.equipment_id = f.equipment_id
        )
        THEN 'new_version' ELSE 'net_new'
    END,
    equipment_sk, equipment_id, name, group_name, updated_at_dt,
    true, updated_at_dt, TIMESTAMP '2099-01-01 12:00:00'
FROM fresh f
