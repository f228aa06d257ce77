WITH {{stored_mart}}
SELECT equipment_name, sum(count)::BIGINT AS failures,
    rank() OVER (ORDER BY failures DESC) AS position
FROM stored_mart
GROUP BY equipment_name
