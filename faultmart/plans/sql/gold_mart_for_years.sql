WITH {{all_records}},
records AS (SELECT * FROM all_records WHERE year(created_at_dt) = 2019),
dimension AS (SELECT * FROM dim_equipment),
{{mart}}
SELECT * FROM mart
