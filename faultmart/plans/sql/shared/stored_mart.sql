-- The mart of the stored records under the stored dimension.
WITH records AS (SELECT * FROM failure_history),
dimension AS (SELECT * FROM dim_equipment),
{{mart}}
SELECT * FROM mart
