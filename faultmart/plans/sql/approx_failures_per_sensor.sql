WITH {{parsed_log}}, {{pairs}},
records AS (SELECT * FROM parsed_log WHERE sensor_id IS NOT NULL),
dimension AS (SELECT * FROM dim_equipment),
{{matches}}
SELECT group_name, count(*) AS failures, count(DISTINCT sensor_id) AS sensors,
    failures / sensors AS failures_per_sensor
FROM matches
GROUP BY group_name
