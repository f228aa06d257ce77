WITH copies AS (
    SELECT *, min(run_date) OVER (PARTITION BY value) AS first_run_date
    FROM failure_log
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY run_date) > 1
)
SELECT run_date, first_run_date, count(*) AS surplus_lines, count(DISTINCT value) AS different_lines
FROM copies
GROUP BY run_date, first_run_date
