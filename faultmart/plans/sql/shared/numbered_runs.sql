-- Every delivery with its place, counted from the oldest and from the newest.
SELECT run_date, row_number() OVER (ORDER BY run_date) AS from_oldest,
    row_number() OVER (ORDER BY run_date DESC) AS from_newest
FROM (
    SELECT run_date FROM equipment
    UNION SELECT run_date FROM equipment_sensors
    UNION SELECT run_date FROM failure_log
)
