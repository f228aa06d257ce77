WITH keyed AS (
    SELECT 'equipment' AS source_table, run_date, equipment_id, NULL::VARCHAR AS sensor_id,
        equipment_id IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT row(name, group_name, updated_at_dt)) AS distinct_rows
    FROM equipment
    GROUP BY run_date, equipment_id
    UNION ALL
    SELECT 'equipment_sensors', run_date, equipment_id, sensor_id,
        equipment_id IS NULL OR sensor_id IS NULL, count(*), 1
    FROM equipment_sensors
    GROUP BY run_date, equipment_id, sensor_id
)
SELECT source_table, run_date, equipment_id, sensor_id,
    CASE
        WHEN has_null THEN 'null_key'
        WHEN distinct_rows > 1 THEN 'conflict'
        WHEN row_count > 1 THEN 'repeat'
    END AS problem,
    row_count, distinct_rows
FROM keyed
WHERE problem IS NOT NULL
