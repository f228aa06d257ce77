WITH {{parsed_log}}, {{readings}},
sorted AS (SELECT measure, list(reading ORDER BY reading) AS stored FROM readings GROUP BY measure),
history AS (
    SELECT *, [stored[(k * len(stored) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
),
arrived AS (
    SELECT run_date, unnest(['temperature', 'vibration']) AS measure,
        nullif(unnest([temperature, vibration]), 0) AS reading
    FROM parsed_log
),
expected AS (
    SELECT measure, count(*) AS n, histogram(len([e FOR e IN edges IF e < reading])) AS bins
    FROM readings JOIN history USING (measure)
    GROUP BY measure
),
observed AS (
    SELECT run_date, measure, count(reading) AS n,
        histogram(len([e FOR e IN edges IF e < reading])) FILTER (reading IS NOT NULL) AS bins
    FROM arrived LEFT JOIN history USING (measure)
    GROUP BY run_date, measure
),
shares AS (
    SELECT run_date, measure, o.n,
        (coalesce(e.bins[bin], 0) + 1) / (e.n + 10) AS p,
        (coalesce(o.bins[bin], 0) + 1) / (nullif(o.n, 0) + 10) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM observed) o LEFT JOIN expected e USING (measure)
)
SELECT run_date, measure, n AS readings, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY ALL
