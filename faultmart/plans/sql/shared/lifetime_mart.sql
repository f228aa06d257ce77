-- The mart of the stored and the delivered records under the stored dimension.
WITH {{all_records}},
records AS (SELECT * FROM all_records),
dimension AS (SELECT * FROM dim_equipment),
{{mart}}
SELECT * FROM mart
