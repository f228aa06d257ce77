WITH {{parsed_log}}
SELECT sensor_id,
    count(*) OVER sensor AS failures,
    min(created_at_dt) OVER sensor AS first_seen,
    created_at_dt AS last_seen,
    log_level AS last_level,
    temperature AS last_temperature,
    vibration AS last_vibration
FROM parsed_log
WHERE created_at_dt IS NOT NULL AND sensor_id <> ''
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY 1 = row_number() OVER (
    sensor
    ORDER BY created_at_dt DESC, log_level DESC,
        temperature DESC NULLS LAST, vibration DESC NULLS LAST
)
