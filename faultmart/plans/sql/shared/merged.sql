-- The stored dimension after each row of `opening` has opened a version.
WITH versions AS (
    SELECT d.*,
        (
            SELECT min(o.updated_at_dt) FROM opening o
            WHERE o.equipment_id = d.equipment_id AND d."current"
        )
            AS closed_at
    FROM dim_equipment d
    UNION ALL
    SELECT equipment_sk, equipment_id, name, group_name, updated_at_dt,
        true, updated_at_dt, TIMESTAMP '2099-01-01 12:00:00',
        lead(updated_at_dt) OVER (PARTITION BY equipment_id ORDER BY run_date)
    FROM opening
)
SELECT equipment_sk, equipment_id, name, group_name,
    coalesce(closed_at, updated_at_dt) AS updated_at_dt,
    "current" AND closed_at IS NULL AS "current",
    valid_from,
    coalesce(closed_at, valid_to) AS valid_to
FROM versions
QUALIFY 1 = row_number() OVER (PARTITION BY equipment_sk ORDER BY versions.updated_at_dt DESC)
