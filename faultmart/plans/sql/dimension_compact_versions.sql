WITH flagged AS (
    SELECT *,
        row_number() OVER history AS place,
        coalesce(
            valid_from = lag(valid_to) OVER history
                AND NOT lag("current") OVER history
                AND name IS NOT DISTINCT FROM lag(name) OVER history
                AND group_name IS NOT DISTINCT FROM lag(group_name) OVER history,
            false
        ) AS continues
    FROM dim_equipment
    WINDOW history AS (PARTITION BY equipment_id ORDER BY valid_from, equipment_sk)
),
chains AS (
    SELECT *, sum((NOT continues)::INTEGER) OVER (PARTITION BY equipment_id ORDER BY place) AS chain
    FROM flagged
)
SELECT arg_min(equipment_sk, place) AS equipment_sk, equipment_id, name, group_name,
    arg_max(updated_at_dt, place) AS updated_at_dt,
    arg_max("current", place) AS "current",
    min(valid_from) AS valid_from,
    arg_max(valid_to, place) AS valid_to,
    count(*) AS versions_merged
FROM chains
GROUP BY equipment_id, chain, name, group_name
