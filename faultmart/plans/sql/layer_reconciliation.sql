WITH {{parsed_log}},
numbered AS (SELECT run_date, sensor_id, row_number() OVER () AS line_no FROM parsed_log),
per_line AS (
    SELECT l.run_date, count(l.sensor_id) AS counted, count(d.equipment_id) > 0 AS known
    FROM numbered l
    LEFT JOIN (SELECT DISTINCT * FROM equipment_sensors) p USING (run_date, sensor_id)
    LEFT JOIN (SELECT * FROM dim_equipment WHERE "current") d ON d.equipment_id = p.equipment_id
    GROUP BY l.run_date, line_no
)
SELECT run_date,
    count(*) AS lines,
    count(*) FILTER (counted = 0) AS no_sensor,
    count(*) FILTER (counted > 0 AND NOT known) AS unattributed,
    count(*) FILTER (known) AS attributed,
    sum(counted)::BIGINT AS mart_failures,
    mart_failures - attributed - unattributed AS surplus
FROM per_line
GROUP BY run_date
