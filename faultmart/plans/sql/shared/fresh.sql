-- The chosen rows of `snapshots` that are newer than all that was stored or delivered before.
WITH {{chosen}}
SELECT *, md5(equipment_id || updated_at_dt::VARCHAR) AS equipment_sk
FROM chosen c
WHERE NOT EXISTS (
        SELECT 1 FROM dim_equipment d
        WHERE d.equipment_id = c.equipment_id AND d.updated_at_dt >= c.updated_at_dt
    )
    AND NOT EXISTS (
        SELECT 1 FROM chosen e
        WHERE e.equipment_id = c.equipment_id AND e.run_date < c.run_date
            AND e.updated_at_dt >= c.updated_at_dt
    )
