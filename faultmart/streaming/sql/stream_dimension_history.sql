WITH observations AS (
    SELECT equipment_id, updated_at_dt AS valid_from, run_date, name, group_name FROM equipment
),
{{chained}}
SELECT * FROM chained
