-- Of `snapshots`, the one row that counts per delivery and id.
SELECT *
FROM snapshots
WHERE equipment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_date, equipment_id
    ORDER BY updated_at_dt DESC, name DESC NULLS LAST, group_name DESC NULLS LAST
)
