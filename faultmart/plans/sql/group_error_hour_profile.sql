WITH {{pairs}}, {{current_groups}},
sensor_groups AS (
    SELECT DISTINCT sensor_id, group_name FROM pairs JOIN current_groups USING (equipment_id)
),
tallies AS (
    SELECT group_name, isodow(created_at_dt) AS weekday, hour(created_at_dt) AS hour, 1 AS tally
    FROM failure_history JOIN sensor_groups USING (sensor_id)
    WHERE log_level = 'ERROR' AND created_at_dt IS NOT NULL
),
all_hours AS (
    SELECT group_name, slot // 24 + 1, slot % 24, 0
    FROM (
        SELECT group_name, unnest(range(168)) AS slot FROM (SELECT DISTINCT group_name FROM tallies)
    )
)
SELECT group_name, weekday::INTEGER AS weekday, hour::INTEGER AS hour, sum(tally)::BIGINT AS errors,
    errors / sum(errors) OVER (PARTITION BY group_name) AS share
FROM (SELECT * FROM tallies UNION ALL SELECT * FROM all_hours)
GROUP BY group_name, weekday, hour
