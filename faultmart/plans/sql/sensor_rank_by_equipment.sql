WITH {{stored_mart}}
SELECT group_name, equipment_name, sensor_id, sum(count)::BIGINT AS failures,
    rank() OVER (PARTITION BY group_name, equipment_name ORDER BY failures DESC) AS sensor_rank
FROM stored_mart
WHERE sensor_id IS NOT NULL
GROUP BY group_name, equipment_name, sensor_id
QUALIFY sensor_rank <= 3
