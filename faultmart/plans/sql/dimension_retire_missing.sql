WITH {{loaded_dimension}},
listed AS (SELECT equipment_id, max(run_date) AS last_listed FROM equipment GROUP BY equipment_id),
dated AS (
    SELECT d.*,
        (
            SELECT min(run_date) FROM equipment
            WHERE d."current" AND (last_listed IS NULL OR run_date > last_listed)
        )
            AS missing_since
    FROM loaded_dimension d LEFT JOIN listed USING (equipment_id)
)
SELECT equipment_sk, equipment_id, name, group_name,
    if(missing_since IS NULL, updated_at_dt, greatest(missing_since::TIMESTAMP, valid_from))
        AS updated_at_dt,
    "current" AND missing_since IS NULL AS "current",
    valid_from,
    if(missing_since IS NULL, valid_to, greatest(missing_since::TIMESTAMP, valid_from)) AS valid_to
FROM dated
