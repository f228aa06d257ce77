WITH {{parsed_log}}, {{numbered_runs}},
run_records AS (
    SELECT run_date, created_at_dt, log_level, sensor_id,
        if(from_oldest IN (2, 4) AND temperature_text = 'err', NULL, temperature) AS temperature,
        if(from_oldest IN (2, 4) AND vibration_text = 'err', NULL, vibration) AS vibration
    FROM parsed_log JOIN numbered_runs USING (run_date)
),
{{run_marts}}
SELECT * FROM run_marts
