WITH deliveries AS (SELECT DISTINCT run_date FROM equipment_sensors),
listings AS (
    SELECT DISTINCT sensor_id, equipment_id, run_date,
        list(DISTINCT run_date ORDER BY run_date) OVER (PARTITION BY sensor_id, equipment_id)
            AS listed_on
    FROM equipment_sensors
    WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL
),
ended AS (
    SELECT *,
        (SELECT min(d.run_date) FROM deliveries d
         WHERE d.run_date > l.run_date AND NOT list_contains(l.listed_on, d.run_date)) AS valid_to
    FROM listings l
)
SELECT sensor_id, equipment_id, min(run_date) AS valid_from, valid_to,
    valid_to IS NULL AS "current", count(*) AS deliveries
FROM ended
GROUP BY sensor_id, equipment_id, valid_to
