-- The mart of each delivery's `run_records`, under its own pairs and the names known then.
WITH snapshots AS (SELECT * FROM equipment), {{fresh}},
runs AS (SELECT DISTINCT run_date FROM failure_log),
delivered AS (
    SELECT r.run_date, f.equipment_id, f.name, f.group_name
    FROM runs r JOIN fresh f ON f.run_date <= r.run_date
    QUALIFY f.run_date = max(f.run_date) OVER (PARTITION BY r.run_date, f.equipment_id)
),
run_pairs AS (SELECT DISTINCT * FROM equipment_sensors),
matches AS (
    SELECT r.*, r.run_date::VARCHAR AS label,
        coalesce(n.equipment_id, d.equipment_id) AS equipment_id,
        coalesce(n.name, d.name) AS equipment_name,
        coalesce(n.group_name, d.group_name) AS group_name
    FROM run_records r
    LEFT JOIN run_pairs p ON p.run_date = r.run_date AND p.sensor_id = r.sensor_id
    LEFT JOIN delivered n ON n.run_date = r.run_date AND n.equipment_id = p.equipment_id
    LEFT JOIN (SELECT * FROM dim_equipment WHERE "current") d
        ON d.equipment_id = CASE WHEN n.equipment_id IS NULL THEN p.equipment_id END
),
{{labelled_mart}}
SELECT * EXCLUDE (label), label AS "partition" FROM labelled_mart
