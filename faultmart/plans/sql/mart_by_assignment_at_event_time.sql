WITH lists AS (SELECT * FROM sensor_list_history UNION SELECT * FROM equipment_sensors),
dated AS (
    SELECT *, (SELECT max(run_date) FROM lists WHERE run_date <= day) AS list_date
    FROM (SELECT *, created_at_dt::DATE AS day FROM failure_history)
),
matches AS (
    SELECT r.*, d.equipment_id, d.name AS equipment_name, d.group_name, NULL AS label
    FROM dated r
    LEFT JOIN lists p ON p.run_date = r.list_date AND p.sensor_id = r.sensor_id
    LEFT JOIN (SELECT * FROM dim_equipment WHERE "current") d ON d.equipment_id = p.equipment_id
),
{{labelled_mart}}
SELECT * EXCLUDE (label) FROM labelled_mart
