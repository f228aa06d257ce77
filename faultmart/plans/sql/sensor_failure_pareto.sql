WITH sensors AS (
    SELECT sensor_id, count(*) AS failures
    FROM failure_history WHERE sensor_id <> '' GROUP BY sensor_id
),
sums AS (
    SELECT *,
        sum(failures) OVER () AS total,
        sum(failures) OVER (ORDER BY failures DESC) AS through,
        through - sum(failures) OVER (PARTITION BY failures) AS ahead
    FROM sensors
)
SELECT sensor_id, failures, through / total AS cumulative_share,
    CASE
        WHEN 100 * ahead < 80 * total THEN 'A'
        WHEN 100 * ahead < 95 * total THEN 'B'
        ELSE 'C'
    END AS priority
FROM sums
