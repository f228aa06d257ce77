WITH {{equipment_records}},
moves AS (
    SELECT equipment_sk, equipment_id, valid_from AS moved_at,
        lag(group_name) OVER history AS old_group, group_name AS new_group
    FROM dim_equipment
    WINDOW history AS (PARTITION BY equipment_id ORDER BY valid_from, equipment_sk)
    QUALIFY row_number() OVER history > 1 AND old_group IS DISTINCT FROM new_group
)
SELECT m.*,
    count(*) FILTER (created_at_dt >= moved_at - INTERVAL 30 DAY AND created_at_dt < moved_at)
        AS failures_before,
    count(*) FILTER (created_at_dt >= moved_at AND created_at_dt < moved_at + INTERVAL 30 DAY)
        AS failures_after
FROM moves m LEFT JOIN equipment_records USING (equipment_id)
GROUP BY ALL
