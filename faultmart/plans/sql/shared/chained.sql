-- One version per id and time of `observations`, each ending where the next begins.
WITH kept AS (
    SELECT *
    FROM observations
    WHERE equipment_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY equipment_id, valid_from
        ORDER BY run_date DESC NULLS LAST, name DESC NULLS LAST, group_name DESC NULLS LAST
    )
),
linked AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY equipment_id ORDER BY valid_from) AS next_from
    FROM kept
)
SELECT md5(equipment_id || valid_from::VARCHAR) AS equipment_sk, equipment_id, name, group_name,
    coalesce(next_from, valid_from) AS updated_at_dt,
    next_from IS NULL AS "current",
    valid_from,
    coalesce(next_from, TIMESTAMP '2099-01-01 12:00:00') AS valid_to
FROM linked
