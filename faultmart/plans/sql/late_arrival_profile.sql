WITH {{parsed_log}},
lags AS (
    SELECT date_trunc('month', created_at_dt)::DATE AS event_month, run_date,
        run_date - created_at_dt::DATE AS days
    FROM parsed_log
    WHERE created_at_dt IS NOT NULL
)
SELECT event_month, run_date,
    count(*) AS lines,
    (sum(count(*)) OVER (PARTITION BY event_month ORDER BY run_date))::BIGINT AS lines_so_far,
    lines_so_far / sum(count(*)) OVER (PARTITION BY event_month) AS share_so_far,
    avg(days) AS avg_lag_days,
    max(days)::INTEGER AS max_lag_days
FROM lags
GROUP BY event_month, run_date
