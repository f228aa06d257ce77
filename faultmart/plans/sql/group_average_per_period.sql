WITH {{stored_mart}},
grained AS (
    SELECT *, unnest(['year', 'month', 'day']) AS grain
    FROM stored_mart WHERE created_at_dt IS NOT NULL
)
SELECT group_name, grain, count(DISTINCT date_trunc(grain, created_at_dt)) AS periods,
    sum(count)::BIGINT AS failures, failures / periods AS avg_failures
FROM grained
GROUP BY group_name, grain
