WITH {{stored_mart}}
SELECT equipment_name, group_name, sensor_id, sum(count)::BIGINT AS failures,
    row_number() OVER (
        ORDER BY failures DESC, sensor_id NULLS LAST, equipment_name NULLS LAST,
            group_name NULLS LAST
    ) AS position
FROM stored_mart
GROUP BY equipment_name, group_name, sensor_id
QUALIFY position <= 10
