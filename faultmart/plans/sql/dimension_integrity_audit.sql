WITH versions AS (
    SELECT *,
        max(valid_to) OVER (
            PARTITION BY equipment_id ORDER BY valid_from, equipment_sk
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM dim_equipment
)
SELECT equipment_id,
    count(*) AS versions,
    count(*) FILTER ("current") AS current_rows,
    count(*) FILTER (valid_from > reached) AS gaps,
    count(*) FILTER (valid_from < reached) AS "overlaps",
    count(*) FILTER (valid_to <= valid_from) AS empty_intervals,
    count(*) FILTER ("current" <> (valid_to = TIMESTAMP '2099-01-01 12:00:00')) AS flag_mismatches,
    current_rows = 1 AND gaps + "overlaps" + empty_intervals + flag_mismatches = 0 AS sound
FROM versions
GROUP BY equipment_id
