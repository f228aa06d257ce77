WITH {{pairs}},
paired AS (
    SELECT h.*, p.equipment_id AS listed_id, row_number() OVER () AS match_no
    FROM failure_history h LEFT JOIN pairs p ON p.sensor_id = h.sensor_id
),
matches AS (
    SELECT r.*, d.equipment_sk AS label, d.equipment_id, d.name AS equipment_name, d.group_name
    FROM paired r
    LEFT JOIN dim_equipment d
        ON d.equipment_id = r.listed_id AND d.valid_from <= r.created_at_dt
            AND r.created_at_dt < d.valid_to
    QUALIFY 1 = row_number()
        OVER (PARTITION BY match_no ORDER BY d.valid_from DESC, d.equipment_sk DESC)
),
{{labelled_mart}}
SELECT label AS equipment_sk, * EXCLUDE (label) FROM labelled_mart
