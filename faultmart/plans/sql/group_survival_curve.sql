WITH {{equipment_errors}}, {{current_groups}},
error_days AS (SELECT DISTINCT equipment_id, created_at_dt::DATE AS day FROM equipment_errors),
spells AS (
    SELECT equipment_id,
        lead(day) OVER (PARTITION BY equipment_id ORDER BY day) AS failed_on,
        coalesce(failed_on,
            (SELECT max(created_at_dt)::DATE FROM failure_history WHERE log_level = 'ERROR')) - day
            AS days
    FROM error_days
),
lengths AS (
    SELECT group_name, days::INTEGER AS days,
        (sum(count(*)) OVER (PARTITION BY group_name ORDER BY days DESC))::BIGINT AS at_risk,
        count(failed_on) AS failed
    FROM spells JOIN current_groups USING (equipment_id)
    GROUP BY group_name, days
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY group_name ORDER BY days) AS survival
FROM lengths
WHERE failed > 0
