WITH snapshots AS (SELECT * FROM equipment), {{fresh}},
only_current AS (
    SELECT equipment_id, any_value([name, group_name]) AS stored
    FROM dim_equipment
    WHERE "current"
    GROUP BY equipment_id
    HAVING count(*) = 1
),
opening AS (
    SELECT fresh.*
    FROM fresh LEFT JOIN only_current USING (equipment_id)
    QUALIFY [name, group_name] IS DISTINCT FROM
        coalesce(lag([name, group_name]) OVER (PARTITION BY equipment_id ORDER BY run_date), stored)
),
{{merged}}
SELECT * FROM merged
