WITH snapshots AS (SELECT * FROM equipment), {{chosen}},
steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous
    FROM (SELECT DISTINCT run_date FROM equipment)
    QUALIFY previous IS NOT NULL
),
earlier AS (
    SELECT s.run_date, equipment_id, name AS old_name, group_name AS old_group, true AS was_listed
    FROM steps s JOIN chosen c ON c.run_date = s.previous
),
later AS (
    SELECT run_date, equipment_id, name AS new_name, group_name AS new_group, true AS is_listed
    FROM steps JOIN chosen USING (run_date)
)
SELECT run_date, equipment_id,
    CASE
        WHEN was_listed IS NULL THEN 'added'
        WHEN is_listed IS NULL THEN 'removed'
        WHEN old_name IS DISTINCT FROM new_name AND old_group IS DISTINCT FROM new_group THEN 'both'
        WHEN old_name IS DISTINCT FROM new_name THEN 'renamed'
        WHEN old_group IS DISTINCT FROM new_group THEN 'regrouped'
    END AS change_type,
    old_name, new_name, old_group, new_group
FROM earlier FULL JOIN later USING (run_date, equipment_id)
WHERE change_type IS NOT NULL
