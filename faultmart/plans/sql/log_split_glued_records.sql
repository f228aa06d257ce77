WITH {{pieces}}, lines AS (SELECT * FROM pieces), {{parsed}}
SELECT run_date, record_no, records_in_line,
    created_at_dt, log_level, sensor_id, temperature, vibration
FROM parsed
