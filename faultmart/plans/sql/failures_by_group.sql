WITH {{stored_mart}}
SELECT group_name, sum(count)::BIGINT AS failures, avg(count) AS avg_failures,
    rank() OVER (ORDER BY failures) AS position
FROM stored_mart
GROUP BY group_name
