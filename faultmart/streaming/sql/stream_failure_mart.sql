WITH {{parsed_log}},
records AS (SELECT * FROM parsed_log),
dimension AS (SELECT * FROM dim_equipment),
{{mart}}
SELECT * FROM mart
