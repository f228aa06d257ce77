WITH {{parsed_log}}, run_records AS (SELECT * FROM parsed_log), {{run_marts}}
SELECT * FROM run_marts
