WITH {{validated_log}},
recovered AS (
    WITH {{pieces}},
    lines AS (
        SELECT * FROM pieces
        WHERE whole IN (SELECT value FROM validated_log WHERE reason IS NOT NULL)
    ),
    {{parsed}}
    SELECT * FROM parsed
)
SELECT created_at_dt, log_level, sensor_id, temperature, vibration, run_date::VARCHAR AS "partition"
FROM recovered
WHERE len(fields) = 6 AND created_at_dt IS NOT NULL AND sensor_id <> ''
    AND temperature IS NOT NULL AND vibration IS NOT NULL AND rtrim(value, ' ') LIKE '%)'
