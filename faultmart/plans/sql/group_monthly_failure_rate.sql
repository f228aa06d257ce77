WITH {{equipment_records}},
months AS (SELECT DISTINCT date_trunc('month', created_at_dt)::DATE AS month FROM failure_history),
fleet AS (
    SELECT month, equipment_id, group_name
    FROM months
    JOIN dim_equipment
        ON valid_from < month + INTERVAL 1 MONTH AND valid_to >= month + INTERVAL 1 MONTH
    QUALIFY 1 = row_number()
        OVER (PARTITION BY month, equipment_id ORDER BY valid_from DESC, equipment_sk DESC)
),
counted AS (
    SELECT equipment_id, date_trunc('month', created_at_dt)::DATE AS month, count(*) AS records
    FROM equipment_records
    GROUP BY ALL
)
SELECT month, group_name, count(*) AS fleet_size, count(records) AS failing_equipment,
    coalesce(sum(records), 0)::BIGINT AS failures, failures / fleet_size AS failures_per_equipment
FROM fleet LEFT JOIN counted USING (equipment_id, month)
GROUP BY month, group_name
