WITH observations AS (
    SELECT equipment_id, updated_at_dt AS valid_from, run_date, name, group_name FROM equipment
    UNION ALL
    SELECT equipment_id, valid_from, NULL, name, group_name FROM dim_equipment
),
{{chained}}
SELECT * FROM chained
